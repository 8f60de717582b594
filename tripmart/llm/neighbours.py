"""Approximate nearest neighbours by counting collisions in sorted projections.

Each block of vectors is indexed by a number of random lines: the vectors'
projections on a line, sorted.  A query opens a window around its own
projection on every line and widens all windows step by step (virtual
rehashing: the wider bucket is a longer stretch of the same sorted array, no
second table).  A vector that falls into the query's window on enough lines is
verified with its exact cosine.  A query stops widening in a block once it has
verified enough vectors there.  How many are enough is measured: for a few of the
queries the block's true neighbours are computed, and the number is set so that nearly
all of them are found.  So recall holds for vectors of any length, and
those without any structure cost more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm import blocks

#: Random lines of the index.
LINES = 96
#: Lines on which a vector must fall into the query's window to be verified.
COLLISIONS = 65
#: Half a window's width at first, in standard deviations of a projection, and its growth.
HALF_WIDTH, GROWTH = 1.2, 1.04
#: Queries on which a block's stopping rule is measured, and the share of their neighbours in the
#: block that must be found.
PROBES, FOUND = 24, 0.95


def lines(width: int, count: int = LINES) -> np.ndarray:
    """The random lines for vectors of this length; the same in every task."""
    return np.random.default_rng(width).standard_normal((width, count))


class SortedProjections:
    """The index of one block of unit vectors: one sorted array for each line.

    The arrays lie one after the other, each raised above the one before, so
    that the ends of a query's windows are found on all lines at once.
    """

    def __init__(self, units: np.ndarray):
        self.units, self.along = units, lines(units.shape[1])
        projected = units @ self.along
        self.spread = float(projected.std()) or 1.0
        self.reach = float(np.abs(projected).max()) + 1.0
        self.lift = np.arange(projected.shape[1]) * 4 * self.reach
        self.first = np.arange(projected.shape[1]) * len(units)
        self.order = np.argsort(projected, axis=0).T.ravel()
        self.sorted = (np.sort(projected, axis=0) + self.lift).T.ravel()
        self.size = len(units)

    def widened(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Positions of the vectors that collide often enough with a unit query, step by step."""
        centre = np.clip(query @ self.along, -self.reach, self.reach)
        counts = np.zeros(self.size, np.int64)
        half = HALF_WIDTH * self.spread
        low = high = np.searchsorted(self.sorted, centre + self.lift)
        while True:
            within = min(half, 0.9 * self.reach)
            left = np.searchsorted(self.sorted, centre - within + self.lift)
            right = np.searchsorted(self.sorted, centre + within + self.lift, side="right")
            left, right = np.maximum(left, self.first), np.minimum(right, self.first + self.size)
            new = [self.order[a:b] for a, b in zip(left.tolist(), low.tolist())]
            new += [self.order[a:b] for a, b in zip(high.tolist(), right.tolist())]
            counts += np.bincount(np.concatenate(new), minlength=self.size)
            low, high = left, right
            yield np.flatnonzero(counts >= COLLISIONS)
            if within < half:  # the windows hold all that they can
                yield np.arange(self.size)
                return
            half *= GROWTH

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """The vectors that a unit query verifies: at least ``wanted``, or all."""
        return next(found for found in self.widened(query) if len(found) >= min(wanted, self.size))

    def enough(self, queries: np.ndarray, k: int) -> int:
        """How many vectors to verify so that most of some unit queries' ``k`` nearest are found."""
        needed = []
        for query in queries[::-(-len(queries) // PROBES)]:
            missing = np.argpartition(-(self.units @ query), min(k, self.size) - 1)[:k]
            for found in self.widened(query):
                late = np.isin(missing, found, assume_unique=True, invert=True)
                needed += [len(found)] * int((~late).sum())
                missing = missing[late]
                if not len(missing):
                    break
        return int(np.quantile(needed, FOUND, method="higher"))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` nearest rows found, by cosine: query_id, rank, id, score.

    Both inputs have ``id`` (long) and ``vector`` (array of numbers); other
    columns are ignored.  Every candidate is indexed.  ``score`` is the exact
    cosine of the original vectors in double precision; ties go to the smaller
    id.  Zero, null or empty vectors take no part, rows with the query's own id
    are no candidates, and vectors meet only those of their own length.  A query
    with fewer than ``k`` candidates gets all of them; empty tables give no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed, index = None, None
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                query_ids, asked = blocks.unpack(row, "query_", "float64")
                ids, rows = blocks.unpack(row, "", "float64")
                norms = np.linalg.norm(rows, axis=1)
                units = rows / norms[:, None]
                if row["ids"] != indexed:
                    indexed, index = row["ids"], SortedProjections(units)
                lengths = np.linalg.norm(asked, axis=1)
                wanted = index.enough(asked / lengths[:, None], k + 1)  # a query may meet itself
                found = []
                for own, query, length in zip(query_ids, asked, lengths):
                    near = index.candidates(query / length, wanted)
                    near = near[ids[near] != own]
                    exact = rows[near] @ query / (norms[near] * length)
                    best = np.lexsort((ids[near], -exact))[:k]
                    found.append((np.full(len(best), own), ids[near][best], exact[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found)],
                    ["query_id", "id", "score"])

    scored = blocks.pairs(blocks.pack(queries, "float64"), blocks.pack(candidates, "float64"),
                          blocks.slots(candidates))
    return blocks.best(scored.mapInArrow(search, "query_id long, id long, score double"), k)
