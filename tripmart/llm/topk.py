"""Exact top-k search by inner product over integer weights.

Every row counts as a sparse vector: a block of rows is turned into postings
(for each term the rows that hold it, with their weights).  A query's terms are
taken one at a time, each scattering its weighted postings into a dense array
of scores; the block's best ``k`` are then selected by partitioning, and the
blocks' selections are merged.  Nothing is skipped, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm import blocks

#: Queries whose score arrays are held at once.
QUERIES_AT_ONCE = 256


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all rows, one term after the other."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for term in range(rows.shape[1]):
        holders = np.flatnonzero(rows[:, term])
        asking = np.flatnonzero(queries[:, term])
        if not len(holders) or not len(asking):
            continue
        added = np.multiply.outer(queries[asking, term], rows[holders, term])
        if len(holders) == len(rows) and len(asking) == len(queries):
            scores += added
        else:
            scores[np.ix_(asking, holders)] += added
    return scores


def select(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal scores the first positions."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` rows of highest inner product: query_id, rank, id, score.

    Both inputs have ``id`` (long) and ``vector`` (array of long); other columns
    are ignored.  Ties go to the smaller id.  Rows that carry the query's own id
    are no candidates; other repeated rows count each for itself.  Vectors that
    are null or empty match nothing, and vectors meet only those of their own
    length.  A query with fewer than ``k`` candidates gets all of them; empty
    tables give no rows.  Sums wrap at 64 bits, as Spark's long arithmetic does.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                query_ids, weights = blocks.unpack(row, "query_", "int64")
                ids, rows = blocks.unpack(row, "", "int64")
                for start in range(0, len(query_ids), QUERIES_AT_ONCE):
                    part = slice(start, start + QUERIES_AT_ONCE)
                    found = []
                    for own, scores in zip(query_ids[part], accumulate(weights[part], rows)):
                        others = np.flatnonzero(ids != own)
                        kept = others[select(scores[others], k)]
                        found.append((np.full(len(kept), own), ids[kept], scores[kept]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(x)) for x in zip(*found)],
                        ["query_id", "id", "score"])

    scored = blocks.pairs(blocks.pack(queries, "int64"), blocks.pack(candidates, "int64"),
                          blocks.slots(candidates))
    return blocks.best(scored.mapInArrow(search, "query_id long, id long, score long"), k)
