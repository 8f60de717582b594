"""The trie of shared conversation openings.

A node is a distinct sequence of first turns; every conversation that begins with it
is a member.  Most openings are their conversation's own, and only the others need
grouping:

1.  Each prefix of a conversation gets a digest of 128 bits; texts go no further.
2.  All digests are counted in a count-min sketch of fixed size.  Its estimate is never
    too low, so an estimate of one proves that no other conversation begins so.
    Such a tail is a chain of nodes of one member each, written where it is read.
3.  The prefixes left are possibly shared.  They alone are shuffled, and grouped exactly.

Sums over subtrees need no walk through the trie.  A conversation saves the text up to
the point where it parts from all with smaller ids, and it has a leaf of its own unless
others extend or repeat it; both are summed over the members of each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import written

#: Counters of the sketch in each of its rows, as a power of two, and an odd factor for each
#: row.  A sketch too small for its input sends more prefixes to the exact grouping.
COUNTERS_LOG2, FACTORS = 20, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Bytes of the sketch that travel as one row, and conversation ids that are joined as one text.
CHUNK_BYTES, CHUNK_IDS = 1 << 12, 4096


def digest(*parts: Column | str) -> tuple[Column, Column]:
    """Two independent 64-bit hashes."""
    return F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts)


def prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each prefix of each conversation, the empty one included.

    one, two: the digest; before: first half of the digest one turn earlier; size: code
    points of the last text; reach: of all texts so far; ends: no turn follows.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    one, two = digest(role, text)
    turns = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), "turn",
        one.alias("one"), two.alias("two"), F.length(text).cast("long").alias("size"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    begins = ids.distinct().select(
        "conv_id", F.lit(0), F.lit(None).cast(turns.schema["turn"].dataType),
        *[F.lit(0).cast("long")] * 3)
    each = Window.partitionBy("conv_id")
    order = each.orderBy("kind", F.asc_nulls_first("turn"), "one", "two")
    so_far = each.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.union(begins).withColumn("depth", F.row_number().over(order) - 1)
    for name in ("one", "two"):  # a turn's hash depends on its place, so their xor on the order
        placed = placed.withColumn(name, F.when(F.col("depth") == 0, 0).otherwise(
            F.xxhash64("depth", name)))
    return placed.select(
        "conv_id", "depth", F.bit_xor("one").over(so_far).alias("one"),
        F.bit_xor("two").over(so_far).alias("two"),
        F.bit_xor("one").over(so_far).bitwiseXOR(F.col("one")).alias("before"), "size",
        F.sum("size").over(so_far).alias("reach"),
        F.lead("depth").over(each.orderBy("depth")).isNull().alias("ends"))


def slots(digests: pa.Array, log2: int) -> np.ndarray:
    """The counters of some digests: a row for each row of the sketch."""
    values = digests.to_numpy().view(np.uint64)
    places = np.stack([(values ^ values >> np.uint64(31)) * np.uint64(factor) for factor in FACTORS])
    row = np.arange(len(FACTORS))[:, None] << log2
    return (places >> np.uint64(64 - log2)).astype(np.int64) + row


def sketch(digests: DataFrame, log2: int) -> np.ndarray:
    """Counters of all values of the column ``one``; they stop at two."""
    size = len(FACTORS) << log2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.uint8)
        for batch in batches:
            found, counts = np.unique(slots(batch.column("one"), log2), return_counts=True)
            counters[found] = np.minimum(counters[found] + np.minimum(counts, 2), 2)
        parts = counters.reshape(-1, CHUNK_BYTES)
        used = np.flatnonzero(parts.any(axis=1)).tolist()
        yield pa.RecordBatch.from_pydict(
            {"chunk": pa.array(used, pa.int64()), "counters": pa.array([parts[i].tobytes() for i in used], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = np.frombuffer(row["counters"], np.uint8)
                merged[row["chunk"]] = np.minimum(merged.get(row["chunk"], 0) + part, 2)
        yield pa.RecordBatch.from_pydict(
            {"chunk": pa.array(list(merged), pa.int64()),
             "counters": pa.array([part.tobytes() for part in merged.values()], pa.binary())})

    chunks = (digests.select("one").mapInArrow(count, "chunk long, counters binary")
              .repartition("chunk").mapInArrow(merge, "chunk long, counters binary"))
    counters = np.zeros((size // CHUNK_BYTES, CHUNK_BYTES), np.uint8)
    for row in chunks.collect():
        counters[row["chunk"]] = np.frombuffer(row["counters"], np.uint8)
    return counters.ravel()


def screened(rows: DataFrame, log2: int) -> DataFrame:
    """The prefixes with alone: proven to be of one conversation; after_alone: its parent is."""
    counters = rows.sparkSession.sparkContext.broadcast(sketch(rows, log2))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone, after = (pa.array((counters.value[slots(batch.column(name), log2)] == 1).any(axis=0))
                            for name in ("one", "before"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, alone, after], [*batch.schema.names, "alone", "after_alone"])

    kept = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(look_up, f"{kept}, alone boolean, after_alone boolean")


def placed_members(rows: DataFrame) -> DataFrame:
    """Possibly shared prefixes, and the first one of each tail, with what their nodes need."""
    maybe = rows.filter("not alone")
    nodes = maybe.groupBy("one", "two").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("members"), F.count_if("ends").alias("ended"))
    tops = rows.filter("alone and not after_alone").withColumns(
        {"owner": F.col("conv_id"), "members": F.lit(1).cast("long"), "ended": F.col("ends").cast("long")})
    each = Window.partitionBy("conv_id")
    order = each.orderBy("depth")
    mine = F.col("owner") == F.col("conv_id")
    leaf = ~F.max(F.col("ends") & ~(mine & (F.col("members") == F.col("ended")))).over(each)
    parted = F.coalesce(F.max(F.when(~mine, F.col("reach"))).over(each), F.lit(0))
    parent = (F.when(F.col("depth") == 0, None)
              .when(F.lag("depth").over(order) == F.col("depth") - 1, F.lag("owner").over(order))
              .otherwise(F.col("conv_id")))
    next_is_mine = ((F.lead("depth").over(order) == F.col("depth") + 1)
                    & (F.lead("owner").over(order) == F.col("conv_id")))
    return maybe.join(nodes, ["one", "two"]).unionByName(tops).select(
        "conv_id", "depth", "one", "two", "ends", "alone", parent.alias("parent_conv_id"),
        leaf.cast("int").alias("leaf"), F.coalesce(next_is_mine, F.lit(False)).alias("parts"),
        F.greatest(parted - F.col("reach") + F.col("size"), F.lit(0)).alias("saved"))


def ended_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order, of the conversations that end at each node.

    Ids are joined in ranges first, and the ranges are hashed one after the other, so no
    task holds all ids of a node.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"one": [node[0]], "two": [node[1]], "ends_sha256": [state.hexdigest()]})

        node, state = None, hashlib.sha256()
        for batch in batches:
            for one, two, ids in zip(*(batch.column(name).to_pylist() for name in ("one", "two", "ids"))):
                if node == (one, two):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield row()
                node, state = (one, two), hashlib.sha256(ids.encode())
        if node:
            yield row()

    ranges = members.filter("ends").groupBy(
        "one", "two", F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (ranges.repartition("one", "two").sortWithinPartitions("one", "two", "chunk")
            .select("one", "two", "ids").mapInArrow(hashed, "one long, two long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                counters_log2: int = COUNTERS_LOG2) -> DataFrame:
    """One row for each node of the trie of conversations.

    conv_id: the smallest member; depth: number of turns; parent_conv_id: the parent's
    conv_id, null for the root; n_convs: members; n_children; n_leaves: nodes of the
    subtree without children; saved_tokens: code points that storing each node's last
    text once saves in the subtree; ends_sha256: digest of the ids, joined by commas,
    of the members that end here.

    ``turns`` has conv_id, turn, role and text; null turns come first, and turns of one
    number in the order of their hashes, so that reruns agree.  Null roles and texts
    count as empty, rows without a conv_id are left out, repeated rows are turns of
    their own, and other columns are ignored.  ``conversations`` may name more conv_ids,
    which then count without any turn.  Without a conversation there is no node.
    ``counters_log2`` sets the sketch's size: 3 * 2**counters_log2 bytes, which the driver
    holds and every task gets.
    """
    spark = turns.sparkSession
    rows = screened(written(spark, prefixes(turns, conversations), "prefixes"), counters_log2)
    members = written(spark, placed_members(rows), "shared-prefixes")
    nothing = F.sha2(F.lit(b""), 256)

    def own_nodes(tail: DataFrame, parent: Column) -> DataFrame:
        zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
        ended = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
        return tail.select(
            "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"),
            one.alias("n_convs"), (~F.col("ends")).cast("long").alias("n_children"),
            one.alias("n_leaves"), zero.alias("saved_tokens"),
            F.when(F.col("ends"), ended).otherwise(nothing).alias("ends_sha256"))

    maybe = members.filter("not alone")
    shared = (maybe.groupBy("one", "two").agg(
        F.min(F.struct("conv_id", "parent_conv_id")).alias("least"), F.max("depth").alias("depth"),
        F.count("*").alias("n_convs"), F.count_if("parts").alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
        .join(ended_digests(maybe), ["one", "two"], "left")
        .select("least.conv_id", F.col("depth").cast("long").alias("depth"), "least.parent_conv_id",
                "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
    tails = rows.filter("alone and after_alone")
    return (own_nodes(tails, F.when(F.col("depth") > 0, F.col("conv_id")))
            .union(own_nodes(members.filter("alone"), F.col("parent_conv_id"))).union(shared))
