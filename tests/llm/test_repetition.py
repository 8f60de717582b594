"""Word windows, periodic runs and conversation prefixes against plain computations."""

import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm import periodic, word_windows
from tripmart.llm.prefix_trie import prefix_trie
from tripmart.llm.queries import collapsed_runs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts):
    """Texts as documents that carry columns named like the operators' own."""
    return spark.createDataFrame(
        [(i, text, "x", 1, "y") for i, text in enumerate(texts)],
        "doc_id long, text string, spans string, start int, runs string")


def plain_windows(texts, width=word_windows.WINDOW):
    split = [(text or "").encode().split() for text in texts]
    first = {}
    for i, words in enumerate(split):
        for j in range(len(words) - width + 1):
            first.setdefault(tuple(words[j:j + width]), i)
    for i, words in enumerate(split):
        gone = {k for j in range(len(words) - width + 1)
                if first[tuple(words[j:j + width])] < i for k in range(j, j + width)}
        yield len(words), len(gone), b" ".join(
            word for k, word in enumerate(words) if k not in gone).decode()


def repetitive_texts():
    random_ = random.Random(3)
    word = lambda: "".join(random_.choices("abcé", k=random_.randint(1, 6)))
    line = [word() for _ in range(30)]  # a line that very many documents hold
    texts = [None, "", " \t\n", "same " * 60, "same\n" * 45, "\x1f ".join("abc"), "word " * 12, "word " * 13]
    for i in range(1500):
        own = [word() for _ in range(random_.randint(0, 25))]
        texts.append(" ".join(own + line[random_.randint(0, 9):] + own[::-1] + [str(i)]))
    texts += texts[40:60]
    texts.append("  ".join([word() for _ in range(3000)] * 2))
    texts.append(texts[-1].replace("a", "b", 1))
    return texts


def test_words_that_an_earlier_document_has(spark):
    texts = repetitive_texts()
    found = {row["doc_id"]: tuple(row)[1:] for row in
             word_windows.without_repeats(documents(spark, texts).repartition(5)).collect()}
    assert [found[i] for i in range(len(texts))] == list(plain_windows(texts))


def test_repeated_rows_and_missing_ids_keep_their_words(spark):
    text = " ".join(map(str, range(40)))
    table = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text)], "doc_id long, text string")
    found = word_windows.without_repeats(table).collect()
    assert sorted((row["doc_id"] or 0, row["n_removed"]) for row in found) == [(0, 0), (5, 0), (5, 0), (9, 40)]
    assert word_windows.without_repeats(table.limit(0)).count() == 0


def plain_runs(words):
    found = {}
    for period in range(1, len(words)):
        i = period
        while i < len(words):
            stop = i
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - i + period >= max(6, 4 * period):
                found.setdefault((i - period, stop - i + period), period)
            i = stop + 1
    return sorted((start, period, length) for (start, length), period in found.items())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40), min_size=1, max_size=4),
       st.integers(1, 9), st.integers(1, 9))
def test_runs_of_every_period(texts, period, turns):
    texts.append(texts[0][:period] * turns + texts[0])
    start, length, of = periodic.find_runs(periodic.numbered(texts), max(map(len, texts)))
    expected, begin = [], 0
    for words in texts:
        expected += [(begin + a, p, n) for a, p, n in plain_runs(words)]
        begin += len(words) + 1
    assert list(zip(start.tolist(), of.tolist(), length.tolist())) == expected


def test_collapsed_texts(spark):
    texts = [None, "", "a b c", "x " + "go on " * 5 + "go stop stop stop stop stop stop", "é " * 100_000,
             "a b a b a b a b c d c d c d c d"]
    found = {row["doc_id"]: row for row in collapsed_runs(documents(spark, texts)).collect()}
    assert [found[i]["n_runs"] for i in range(6)] == [0, 0, 0, 2, 1, 2]
    assert tuple(found[0])[2:6] == (None,) * 4 and found[0]["collapsed_sha256"] == sha("")
    assert tuple(found[3])[2:6] == (12, 6, 1, 6000)
    assert found[3]["runs_sha256"] == sha("1,11,2\n12,6,1\n")
    assert found[3]["collapsed_sha256"] == sha("x go on stop")
    assert tuple(found[4])[2:6] == (0, 100_000, 1, 100_000_000)
    assert tuple(found[5])[2:6] == (0, 8, 2, 4000)  # of two alike the first
    assert collapsed_runs(documents(spark, texts).limit(0)).count() == 0


def plain_trie(turns, more=()):
    talks = defaultdict(list, {conv_id: [] for conv_id in more})
    for conv_id, turn, role, text in turns:
        talks[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {conv_id: tuple(turn[1:] for turn in sorted(talk)) for conv_id, talk in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(talks):
        for depth in range(len(talks[conv_id]) + 1):
            members[talks[conv_id][:depth]].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = [str(conv_id) for conv_id in members[node] if talks[conv_id] == node]
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None,
                     len(members[node]), len(children[node]), leaves[node], saved[node], sha(",".join(ends))))
    return sorted(rows, key=str)


def test_trie_of_conversations(spark):
    random_ = random.Random(4)
    # made-up turns: few different ones, so that openings are shared at every depth
    turns = [(conv_id, turn if random_.random() < .95 else None, random_.choice(["user", "helper", None]),
              random_.choice(["", "yes", "né", None, "no"]))
             for conv_id in range(400) for turn in range(random_.randint(1, 6))]
    turns = list({row[:2]: row for row in turns}.values())  # without ties
    turns += [(conv_id, turn, "user", f"the same {turn}") for conv_id in range(9000, 19000, 2) for turn in (0, 1)]
    table = spark.createDataFrame([(*row, 1, "x") for row in turns],
                                  "conv_id long, turn int, role string, text string, depth int, one string")
    more = spark.createDataFrame([(700,), (3,), (None,)], "conv_id long")
    expected = plain_trie(turns, [700])
    for size in (20, 12):  # a crowded sketch gives the same trie
        found = prefix_trie(table, more, counters_log2=size).collect()
        assert sorted(map(tuple, found), key=str) == expected


def test_small_tries(spark):
    kind = "conv_id long, turn int, role string, text string"
    assert prefix_trie(spark.createDataFrame([], kind)).count() == 0
    rows = [(7, 1, "user", "a"), (7, 1, "user", "a"), (None, 1, "user", "b")]
    found = prefix_trie(spark.createDataFrame(rows, kind)).collect()
    assert sorted(map(tuple, found)) == sorted(plain_trie(rows[:2]))
