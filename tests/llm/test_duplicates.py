"""Near duplicates and repeated passages against brute force on small texts."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.llm import repeats, simhash
from tripmart.llm.components import connected_components

WORDS = ["alpha", "beta", "gamma", "delta", "Épsilon", "zeta", "eta", "theta"]


def documents(spark, texts):
    """Texts as documents that carry columns named like the operators' own."""
    return spark.createDataFrame(
        [(i, text, "x", "y", len(text or "")) for i, text in enumerate(texts)],
        "doc_id long, text string, spans string, fingerprint string, n_chars long")


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.text(alphabet="aB é\t\n\x1f ", max_size=40))
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


def test_long_texts_count_past_a_byte():
    text = " ".join(random.Random(1).choices(WORDS, k=3000))
    assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 5))
def test_partitions_miss_no_pair(seed, distance):
    random_ = np.random.default_rng(seed)
    values = random_.integers(0, 2**63, 50).astype(np.uint64)
    bits = simhash.as_bits(values).astype(float)
    plan = simhash.plan_partitions(int(random_.integers(2, 10**9)), bits.T @ bits, max(distance, 1))
    flips = random_.choice(64, distance, replace=False).tolist()
    assert any(len(set(flips) & set(part)) <= radius for part, radius in plan)


def test_groups_are_all_that_links_reach(spark):
    random_ = random.Random(2)
    texts = [None, "", "  "]
    for _ in range(12):
        text = random_.choices(WORDS, k=150)
        for _ in range(5):
            text = text[:]
            text[random_.randrange(150)] = "changed"
            texts.append(" ".join(text))
    found = {row["doc_id"]: row for row in simhash.near_duplicates(documents(spark, texts)).collect()}
    marks = [slow_fingerprint(text or "") for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 4)
                 for i in range(len(texts))]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{m:016x}" for m in marks]


def test_dense_buckets_stay_connected():
    centre, values = 12345678901234567890, []
    for i in range(40):
        values += [centre ^ (1 << i), centre ^ (3 << i)]
    values = np.unique(np.array(values, np.uint64))
    a, b = simhash.links_in_buckets(np.zeros(len(values), np.uint64), values, 4)
    assert len(a) == len(values) - 1 and set(a.tolist()) | set(b.tolist()) == set(values.tolist())


@pytest.mark.parametrize("distance", [1, 4])
def test_sparse_buckets_are_split_and_lose_no_link(distance):
    random_ = np.random.default_rng(distance)
    values = random_.integers(0, 2**63, 3000, dtype=np.uint64) << np.uint64(20)  # the low bits are equal
    for step in range(300):  # chains: each a few bits from the one before
        flips = random_.choice(64, random_.integers(1, distance + 1), replace=False)
        values[step + 1] = values[step] ^ np.uint64(sum(1 << int(bit) for bit in flips)) \
            if step % 10 else values[step + 1]
    values = np.unique(values)
    a, b = simhash.links_in_buckets(np.zeros(len(values), np.uint64), values, distance)
    assert (np.bitwise_count(a ^ b) <= distance).all()

    def groups(left, right):
        group = np.arange(len(values))
        while True:
            least = group.copy()
            np.minimum.at(least, left, group[right])
            np.minimum.at(least, right, group[left])
            if (least == group).all():
                return group.tolist()
            group = least

    near = [np.flatnonzero(np.bitwise_count(values ^ value) <= distance) for value in values]
    every = np.repeat(np.arange(len(values)), [len(x) for x in near]), np.concatenate(near)
    found = groups(np.searchsorted(values, a), np.searchsorted(values, b))
    assert found == groups(*every) and len(set(found)) < len(values) - 200


def test_one_representative_stays_even_if_rows_repeat(spark):
    table = documents(spark, ["same words here again now", "same words here again now", "other", None])
    table = table.union(table)
    kept = simhash.representatives(table)
    assert kept.columns == table.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 2, 3]
    assert simhash.representatives(table.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200 + i) for i in range(50)] + [(7, 7)]
    found = {row["node"]: row["component"] for row in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in [100, *range(200, 250)]}


def slow_repeats(texts, length=repeats.LENGTH):
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    result = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        result.append((int(gone.sum()), len(repeats.runs(gone)[0]),
                       np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return result


def passages():
    """Texts with passages shared in whole, in part, shifted, once over and with a period."""
    random_ = random.Random(4)

    def fresh(n):
        return "".join(random_.choices("abcdefgh é", k=n))

    shared = [fresh(700), fresh(450), fresh(400), fresh(399)]
    texts = [fresh(900), None, "", "ab" * 900, "x" * 2000, "x" * 399, "x" * 401, fresh(350) * 3]
    for i in range(40):
        part = shared[i % 4]
        texts.append(fresh(random_.randrange(300)) + part[i % 3:] + fresh(random_.randrange(300)))
    return texts + [shared[0][100:650] + shared[1], shared[0] + shared[0][:420]]


def test_repeated_passages(spark):
    texts = passages()
    expected = slow_repeats([(text or "").encode() for text in texts])
    found = repeats.without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found] == expected
    assert [r["n_bytes"] for r in found] == [len((text or "").encode()) for text in texts]


def test_anchors_with_many_surroundings_are_counted(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_STRETCHES", 3)
    test_repeated_passages(spark)


def test_shorter_passages(spark):
    texts = passages()
    expected = [kept.decode(errors="ignore") for _, _, kept in
                slow_repeats([(text or "").encode() for text in texts], 120)]
    table = documents(spark, texts).withColumn("_of", F.lit("x"))
    table = table.withColumn("_spans", F.lit(3)).withColumn("_", F.lit(None).cast("string"))
    found = repeats.cleaned(table, 120)
    assert found.schema == table.schema
    assert [row["text"] or "" for row in found.orderBy("doc_id").collect()] == expected


def test_long_texts_are_hashed_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCH", 1000)
    hashed = [row for text in passages() if text for row in [text * 4]]
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(hashed))), "text": hashed})
    for ids, begins, data, offsets in repeats.stretches(iter([batch]), 400):
        text = hashed[ids[0]].encode()
        if len(ids) == 1:
            assert data.tobytes() == text[begins[0]:begins[0] + len(data)]


def test_cleaned_documents_keep_their_columns(spark):
    table = documents(spark, passages())
    found = repeats.cleaned(table)
    assert found.schema == table.schema
    rows = {row["doc_id"]: row for row in found.collect()}
    assert rows[0]["text"] == passages()[0] and rows[1]["text"] is None and rows[4]["text"] == ""
    assert all(row["n_chars"] == len(row["text"] or "") for row in rows.values())
    assert repeats.cleaned(table.limit(0)).count() == 0
