"""Periodic runs: stretches of words that repeat one period over and over.

A run has the smallest period q, at least ``LEAST_WORDS`` words and ``LEAST_TURNS``
periods, and no neighbouring word continues it.  Runs are the long diagonals of
the table that marks equal words of a text, and only its marked cells are visited:

*   For each word, an earlier occurrence at lag q adds to the match length of the
    diagonal q.  A diagonal that ends long enough gives its run at once.
*   Frequent words have too many earlier occurrences for that.  So lags over g/2
    and up to g are followed by groups of g words, for g = 1, 2, 4, ...: within a run
    of such a period, the nearest earlier occurrence of a group always lies exactly
    one period back.  Each word then visits one cell for each g, even in a text of
    one word repeated.
*   Groups that occur once cannot lie in a run with a longer period and are left out
    from there on, so that ordinary prose ends after a few sizes.

Equal groups are found by sorting pairs of the smaller groups' numbers, so matches
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches as arrow

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_TURNS = 6, 4


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs among numbered words, by start, then period.

    ``longest``: words of the longest text in ``words``; texts are kept apart by a
    number that occurs once.
    """
    found = [np.zeros((3, 0), np.int64)]
    at, kind, size, most = np.arange(len(words)), words, 1, longest // LEAST_TURNS
    while len(at) and size // 2 < most:
        order = np.argsort(kind, kind="stable")
        place, sorted_kind = at[order], kind[order]
        new = np.concatenate([[True], sorted_kind[1:] != sorted_kind[:-1]])
        back = np.where(new, len(words), place - np.concatenate([[0], place[:-1]]))
        lag = np.empty_like(back)
        lag[order] = back
        found.append(ended_diagonals(at, lag, size))

        near = back <= most
        near[:-1] |= near[1:] & ~new[1:]
        alive = np.zeros(len(words), np.int64)  # 0: no other occurrence near enough
        alive[place[near]] = np.cumsum(new)[near]
        at = at[alive[at] > 0]
        at = at[at + size < len(words)]
        at = at[alive[at + size] > 0]
        kind = alive[at] * (len(words) + 1) + alive[at + size]
        size *= 2
    runs = np.concatenate(found, axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def ended_diagonals(at: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
    """Runs of a period over size/2 and up to ``size``, from the lags of groups of that size."""
    followed = (lag > size // 2) & (lag <= size)
    at, lag = at[followed], lag[followed]
    first = np.flatnonzero(np.concatenate([
        [True], (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1])])[:len(at)])
    period = lag[first]
    length = np.diff([*first, len(at)]) + size - 1 + period
    enough = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
    return np.stack([at[first] - period, length, period])[:, enough]


def numbered(texts: list[list[bytes]]) -> np.ndarray:
    """Equal words of all texts get equal numbers; a number of its own follows each text."""
    known: dict[bytes, int] = {}
    fresh, parts = count(), []
    for i, words in enumerate(texts):
        parts.append(np.fromiter(map(known.setdefault, words, fresh), np.int64, len(words)))
        parts.append(np.array([-1 - i]))
    return np.concatenate(parts)


def collapsed(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length, period) and text with one period left of each run.

    Words are split at ASCII white space and joined by one space.  A word goes if
    any run holds it after the run's first period.  Null and empty texts have no
    words and no runs.  Each row is judged by itself, so repeated rows give repeated
    results; other columns are ignored, and an empty table gives no rows.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches):
            texts = [(text or b"").split()
                     for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            sizes = np.array([len(words) for words in texts])
            begins = np.concatenate([[0], np.cumsum(sizes + 1)])
            start, length, period = find_runs(numbered(texts), int(sizes.max()))
            change = np.zeros(begins[-1] + 1, np.int32)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            gone = np.cumsum(change) > 0
            edges = np.searchsorted(start, begins)
            for i in np.flatnonzero(np.diff(edges)).tolist():
                stays = ~gone[begins[i]:begins[i] + sizes[i]]
                texts[i] = np.array(texts[i], object)[stays].tolist()
            start = start - np.repeat(begins[:-1], np.diff(edges))
            runs = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (start, length, period)],
                ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), runs,
                 pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "text"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        searched, "doc_id long, n_words long, "
                  "runs array<struct<start: long, length: long, period: long>>, text string")
