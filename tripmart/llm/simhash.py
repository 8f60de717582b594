"""Near-duplicate documents by 64-bit SimHash fingerprints within a few bits.

Pairs of fingerprints are found by a generalised pigeonhole: the 64 bits are
grouped into partitions, correlated bits together, and each partition gets its
own threshold.  If the thresholds plus one add up to the allowed distance plus
one, two fingerprints within that distance must lie within the threshold in at
least one partition.  Partitions and thresholds are chosen by dynamic
programming on the candidate counts that the bits' statistics over all
fingerprints let expect.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches as arrow
from tripmart.llm.components import connected_components
from tripmart.llm.storage import written

BITS = 64
#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
#: Cost of a row sent to a partition's bucket, and of comparing two fingerprints there.
ROW_COST, PAIR_COST = 1.0, 0.01
#: Buckets up to this size compare all neighbours at once; larger ones grow a forest.
SMALL_BUCKET = 24
#: Fingerprints that a bucket's forest compares with all others before the bucket is split.
PATIENCE = 256

#: For every byte, its eight bits (highest first) as the eight bytes of a word.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)).view(np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bits that are set in over half of its shingles' XXH64.

    Words are runs of bytes other than ASCII white space, A-Z in lower case;
    fewer words than a shingle needs are one shingle, no word gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashed = xxhash.xxh64_digest(line, 42)
    else:
        ends = np.cumsum([len(word) + 1 for word in words])
        starts = [0, *ends[:-shingle_words].tolist()]
        stops = (ends[shingle_words - 1:] - 1).tolist()
        digest = xxhash.xxh64_digest
        hashed = b"".join([digest(line[a:b], 42) for a, b in zip(starts, stops)])
    spread = SPREAD[np.frombuffer(hashed, np.uint8).reshape(-1, 8)]
    count = np.zeros(BITS, np.int64)
    for start in range(0, len(spread), 255):  # each byte of the sum counts to 255
        count += spread[start:start + 255].sum(axis=0, dtype=np.uint64).view(np.uint8)
    return int.from_bytes(np.packbits(2 * count > len(spread)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"", shingle_words)
                     for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(hashed, "doc_id long, fingerprint long"))


def as_bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each fingerprint, lowest bit first."""
    return np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many set both bits i and j, over all of them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = as_bits(batch.column("fingerprint").to_numpy()).astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS, dtype=np.int32)), pa.array(both.ravel())],
            ["cell", "n"])

    rows = (distinct.select("fingerprint").mapInArrow(counted, "cell int, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    both = np.zeros(BITS * BITS)
    for row in rows:
        both[row["cell"]] = row["n"]
    return distinct.count(), both.reshape(BITS, BITS)


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, correlated bits together."""
    share = both / max(total, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for part in range(parts):
        size = -(-len(left) // (parts - part))
        group = [left.pop(0)]
        while len(group) < size:
            closest = max(left, key=lambda bit: related[bit, group].sum())
            left.remove(closest)
            group.append(closest)
        groups.append(sorted(group))
    return groups


def expected_cost(ones: np.ndarray, total: int, radius: int) -> float:
    """Cost of probing a partition within ``radius``: rows sent, and pairs to compare."""
    if radius < 0:
        return 0.0
    differ = np.zeros(radius + 1)  # chance that two fingerprints differ in 0, 1, ... bits here
    differ[0] = 1
    for p in 2 * ones * (1 - ones):
        differ = differ * (1 - p) + np.concatenate([[0], differ[:-1]]) * p
    variants = sum(comb(len(ones), i) for i in range(radius + 1))
    return ROW_COST * total * variants + PAIR_COST * total * total / 2 * differ.sum() * (1 + radius)


def plan_partitions(total: int, both: np.ndarray,
                    distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Partitions as (bits, threshold) of the least expected cost that miss no pair."""
    ones, best = np.diag(both) / max(total, 1), (float("inf"), [])
    for parts in range(2, distance + 2):
        groups = group_bits(both, total, parts)
        # least[u]: cheapest way to share u units; a partition with u units has threshold u - 1
        least: list[tuple[float, list[int]]] = [(0.0, [])] + [(float("inf"), [])] * (distance + 1)
        for group in groups:
            cost = [expected_cost(ones[group], total, units - 1) for units in range(distance + 2)]
            least = [min(((least[units - own][0] + cost[own], [*least[units - own][1], own])
                          for own in range(units + 1)), key=lambda x: x[0])
                     for units in range(distance + 2)]
        chosen = least[distance + 1]
        if chosen[0] < best[0]:
            best = (chosen[0], [(g, u - 1) for g, u in zip(groups, chosen[1]) if u])
    return best[1]


def links_in_bucket(values: np.ndarray, distance: int, parent: float) -> Iterator[tuple]:
    """Links of one large bucket, from a bucket of ``parent`` fingerprints or none (infinite).

    They are a spanning forest: a fingerprint that is reached takes those near it off
    the list, so a dense group costs little more than its size.  A bucket that is not
    dense would cost its square, so it is split by the bits that tell its fingerprints
    apart: of ``distance + 2`` groups of bits, near ones are equal in at least two.
    """
    values = np.unique(values)
    rest, compared = values, 0
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            if compared == PATIENCE and len(rest) > PATIENCE and len(values) <= parent / 2:
                ones = as_bits(values).mean(axis=0)
                telling = np.argsort(-ones * (1 - ones), kind="stable")
                groups = [telling[first::distance + 2].tolist() for first in range(distance + 2)]
                for one, other in combinations(groups, 2):
                    own = np.uint64(sum(1 << bit for bit in one + other))
                    order = np.argsort(values & own)
                    yield links_in_buckets((values & own)[order], values[order], distance, len(values))
                return
            at = reached.pop()
            compared += 1
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                yield np.full(int(near.sum()), at), rest[near]
                reached.extend(rest[near])
                rest = rest[~near]


def links_in_buckets(keys: np.ndarray, values: np.ndarray, distance: int,
                     parent: float = float("inf")) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``distance`` in each bucket; ``keys`` are sorted."""
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([begins, [len(keys)]]))
    left, right = [], []
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for step in range(1, min(SMALL_BUCKET, len(keys))):
        a = np.flatnonzero(small[:-step] & (keys[step:] == keys[:-step]))
        if not len(a):
            break
        a = a[np.bitwise_count(values[a] ^ values[a + step]) <= distance]
        left.append(values[a])
        right.append(values[a + step])
    for begin, size in zip(begins[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        for a, b in links_in_bucket(values[begin:begin + size], distance, parent):
            left.append(a)
            right.append(b)
    if not left:
        return values[:0], values[:0]
    return np.concatenate(left), np.concatenate(right)


def near_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links a, b between distinct fingerprints that join all within ``distance`` bits."""
    total, both = bit_statistics(distinct)
    plan = plan_partitions(total, both, distance)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for part, (bits, radius) in enumerate(plan):
                mask = np.uint64(sum(1 << bit for bit in bits))
                for flips in range(radius + 1):
                    for flipped in combinations(bits, flips):
                        key = (values & mask) ^ np.uint64(sum(1 << bit for bit in flipped))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(key), part, np.int32)),
                             pa.array(key.view(np.int64)), pa.array(values.view(np.int64))],
                            ["part", "key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.uint64), np.zeros(0, np.uint64)

        def out(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = links_in_buckets(keys, values, distance)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            part = batch.column("part").to_numpy().astype(np.uint64)
            key = batch.column("key").to_numpy().view(np.uint64)
            # one number for both; should two buckets ever get the same, more is compared, not less
            key = key ^ (part * np.uint64(0x9E3779B97F4A7C15))
            keys = np.concatenate([keys, key])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy().view(np.uint64)])
            last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
            if last:  # the last bucket may go on in the next batch
                yield out(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
        if len(keys):
            yield out(keys, values)

    return (distinct.select("fingerprint")
            .mapInArrow(probes, "part int, key long, fingerprint long")
            .repartition("part", "key").sortWithinPartitions("part", "key")
            .mapInArrow(linked, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked if their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest doc_id that links lead to, the
    document's own included.  Null and empty texts have fingerprint zero and are
    linked like any other.  Repeated rows are repeated in the result.  Columns
    other than doc_id and text are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    hashed = written(spark, fingerprints(documents, shingle_words), "fingerprints")
    distinct = written(spark, hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                       "distinct-fingerprints")
    linked = connected_components(near_links(distinct, distance).distinct())
    member = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    return (hashed.join(member.join(smallest, "component").select("fingerprint", "component_id"),
                        "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def representatives(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    It is the one with the smallest doc_id; of rows that repeat that doc_id one stays.
    """
    own = near_duplicates(documents).groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
    # most documents stay, so those that do not are the shorter list to join with
    other = written(documents.sparkSession, own.filter("doc_id <> component_id or rows > 1")
                    .select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")),
                    "not-as-they-are")
    repeated = documents.join(other.filter("stays").select("doc_id"), "doc_id", "left_semi")
    return (documents.join(other.select("doc_id"), "doc_id", "left_anti")
            .unionByName(repeated.dropDuplicates(["doc_id"])))
