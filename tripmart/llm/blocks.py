"""Vectors packed into blocks, and every block of queries set against every block of rows.

A search of stated queries over all rows compares blocks, not rows: each task
gets one packed matrix of either side at a time, so memory does not grow with
the table, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a block.
BLOCK_ROWS = 4096
#: Groups that the blocks of rows are dealt into at least, and blocks in a group at most on
#: average; query blocks go to each group.
SLOTS, BLOCKS_IN_SLOT = 64, 16

PACKED = "width int, ids binary, cells binary"


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double"))
                   | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def pack(vectors: DataFrame, dtype: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length from columns ``id`` and ``vector``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            vector = batch.column("vector")
            widths = vector.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                chosen = np.flatnonzero(widths == width)
                cells = (vector.take(pa.array(chosen)).flatten()
                         .to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, width))
                order = np.argsort(ids[chosen], kind="stable")
                for start in range(0, len(order), rows):
                    part = order[start:start + rows]
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([width], pa.int32()),
                        "ids": [ids[chosen][part].tobytes()],
                        "cells": [np.ascontiguousarray(cells[part]).tobytes()]})

    return vectors.select("id", "vector").mapInArrow(packed, PACKED)


def slots(vectors: DataFrame) -> int:
    """The number of groups for a table: it grows with the table, so that no group does."""
    return max(SLOTS, vectors.count() // (BLOCK_ROWS * BLOCKS_IN_SLOT))


def pairs(queries: DataFrame, candidates: DataFrame, slots: int) -> DataFrame:
    """Each packed block of queries beside each packed block of candidates of its width."""
    left = queries.select("width", F.col("ids").alias("query_ids"),
                          F.col("cells").alias("query_cells"),
                          F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    right = candidates.withColumn(
        "slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    return left.join(right, ["width", "slot"])


def unpack(row: dict, side: str, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of one side of a row of ``pairs`` (``side``: "query_" or "")."""
    ids = np.frombuffer(row[side + "ids"], np.int64)
    return ids, np.frombuffer(row[side + "cells"], dtype).reshape(len(ids), row["width"])


def best(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, ranked from 1."""
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
