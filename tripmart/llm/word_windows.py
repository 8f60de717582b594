"""Removal of runs of words that an earlier document has already.

Every window of ``WINDOW`` words is judged: if a document with a smaller doc_id has
the same window, all its words go.  Windows are not sent around one by one:

1.  Each window has a minimiser: of all groups of ``GROUP`` words in it, the one with
    the least hash.  Consecutive windows mostly share theirs and make up one super-k-mer.
    Equal windows have equal minimisers, so a minimiser that occurs once settles all
    its windows.
2.  Super-k-mers that are equal as a whole are counted as one.  All but the first
    document lose them, and only the first goes on.
3.  The others travel as one packed string each to the bucket of their minimiser,
    where their windows are sorted, and equal ones stand side by side.
4.  A bucket with over ``BUCKET_ROWS`` rows, say of a line that stands in very many
    documents, is dealt out again: its windows travel singly and are grouped by
    themselves, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches as arrow
from tripmart.llm.repeats import PrefixHashes, runs, scrambled, sliding_least
from tripmart.llm.storage import written

#: Words of a window, and of the groups among which its minimiser is chosen.
WINDOW, GROUP = 13, 4
#: Windows of a super-k-mer at most: texts with a short period have one minimiser throughout.
MOST_WINDOWS = 64
#: Rows of a bucket that one task sorts; larger buckets are dealt out by single windows.
BUCKET_ROWS = 1000

SUPER_KMERS = "minimiser long, content long, doc_id long, start int, windows int"


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of texts given as bytes, and which text each word is in."""
    apart = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[True], apart[:-1]]) | edge[:-1]
    after = np.concatenate([apart[1:], [True]]) | edge[1:]
    starts, stops = np.flatnonzero(before & ~apart), np.flatnonzero(after & ~apart) + 1
    hashes = scrambled(PrefixHashes(data).of(starts, stops - starts)) + (stops - starts).astype(np.uint64)
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def super_kmers(documents: DataFrame) -> DataFrame:
    """All windows, a row for those in a row that share their minimiser.

    content: hash of all the words that they cover; start: number of the first word.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches):
            data, offsets = arrow.byte_view(batch.column("text"))
            words, owner = word_hashes(data, offsets)
            if len(words) < WINDOW:
                continue
            hashes = PrefixHashes(np.arange(len(words)), words)
            least = sliding_least(scrambled(hashes.all_of(GROUP)), WINDOW - GROUP + 1)
            starts = np.flatnonzero(owner[:-WINDOW + 1] == owner[WINDOW - 1:])
            if not len(starts):
                continue
            value, text = least[starts], owner[starts]
            new = np.concatenate([[True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])])
            first = np.flatnonzero(new)
            since = np.arange(len(starts)) - np.repeat(first, np.diff([*first, len(starts)]))
            first = np.flatnonzero(since % MOST_WINDOWS == 0)
            size, start, text = np.diff([*first, len(starts)]), starts[first], text[first]
            content = scrambled(hashes.of(start, size + WINDOW - 1)) + size.astype(np.uint64)
            begins = np.searchsorted(owner, np.arange(len(batch)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(value[first].view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(batch.column("doc_id").to_numpy()[text]),
                 pa.array((start - begins[text]).astype(np.int32)), pa.array(size.astype(np.int32))],
                ["minimiser", "content", "doc_id", "start", "windows"])

    return documents.filter("doc_id is not null").mapInArrow(find, SUPER_KMERS)


def packed(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """The words of the super-k-mers in ``pieces`` as strings, cut from their documents.

    Those of crowded buckets come as single windows, with ``minimiser`` null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches):
            rows = []
            for doc_id, text, wanted in zip(*(batch.column(name).to_pylist()
                                              for name in ("doc_id", "text", "pieces"))):
                words = text.encode().split() if wanted else []
                for piece in wanted or ():
                    start, windows = piece["start"], piece["windows"]
                    if not piece["crowded"]:
                        rows.append((piece["minimiser"], doc_id, start,
                                     b" ".join(words[start:start + windows + WINDOW - 1])))
                        continue
                    rows += [(None, doc_id, i, b" ".join(words[i:i + WINDOW]))
                             for i in range(start, start + windows)]
            if rows:
                minimiser, doc_id, start, words = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(minimiser, pa.int64()), pa.array(doc_id, pa.int64()),
                     pa.array(start, pa.int32()), pa.array(words, pa.binary())],
                    ["minimiser", "doc_id", "start", "words"])

    return (documents.join(pieces, "doc_id", "left").select("doc_id", "text", "pieces")
            .mapInArrow(cut, "minimiser long, doc_id long, start int, words binary"))


def sorted_windows(rows: list[dict]) -> list[tuple[int, int, int]]:
    """doc_id, first word and end of the repeated windows in one bucket's strings."""
    windows = []
    for row in rows:
        words = row["words"].split(b" ")
        windows += [(words[i:i + WINDOW], row["doc_id"], row["start"] + i)
                    for i in range(len(words) - WINDOW + 1)]
    windows.sort()
    found = []
    for _, same in groupby(windows, key=lambda window: window[0]):
        _, least, _ = next(same)
        found += [(doc_id, start, start + WINDOW) for _, doc_id, start in same if doc_id > least]
    return found


def in_buckets(strings: DataFrame) -> DataFrame:
    """The repeated windows of every bucket that one task can sort."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in arrow.slices(batches, "words") for row in batch.to_pylist())
        for _, bucket in groupby(rows, key=lambda row: row["minimiser"]):
            found = sorted_windows(list(bucket))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*found)],
                    ["doc_id", "start", "stop"])

    return (strings.filter("minimiser is not null").repartition("minimiser")
            .sortWithinPartitions("minimiser")
            .mapInArrow(search, "doc_id long, start long, stop long"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id and the ranges of words that windows of earlier documents cover."""
    spark = documents.sparkSession
    shared = (super_kmers(documents).groupBy("minimiser").agg(F.count("*").alias("n"))
              .filter("n > 1").select("minimiser"))
    rows = written(spark, super_kmers(documents).join(shared, "minimiser", "left_semi"),
                   "super-kmers")
    kinds = written(spark, rows.groupBy("minimiser", "content").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-super-kmers")
    mixed = (kinds.groupBy("minimiser")
             .agg(F.sum("copies").alias("rows"), F.min("first").alias("a"), F.max("first").alias("b"))
             .filter("a < b").select("minimiser", (F.col("rows") > BUCKET_ROWS).alias("crowded")))
    kinds = (kinds.join(mixed, "minimiser", "left").filter("copies > 1 or crowded is not null")
             .select("minimiser", "content", "first", "crowded"))
    rows = (rows.join(kinds, ["minimiser", "content"])
            .filter("doc_id > first or crowded is not null"))
    rows = written(spark, rows, "repeated-super-kmers")
    whole = rows.filter("doc_id > first").select(
        "doc_id", F.col("start").cast("long").alias("start"),
        (F.col("start") + F.col("windows") + WINDOW - 1).cast("long").alias("stop"))
    pieces = rows.filter("doc_id = first").groupBy("doc_id").agg(F.collect_list(
        F.struct("minimiser", "start", "windows", "crowded")).alias("pieces"))
    strings = packed(documents, pieces)
    single = strings.filter("minimiser is null").select("doc_id", "start", "words")
    least = single.groupBy("words").agg(F.min("doc_id").alias("least"))
    crowded = single.join(least, "words").filter("doc_id > least").select(
        "doc_id", F.col("start").cast("long").alias("start"),
        (F.col("start") + WINDOW).cast("long").alias("stop"))
    return (whole.union(in_buckets(strings)).union(crowded)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and text (the words left, joined by one space) of every document.

    The document with the smallest doc_id keeps what others repeat; what repeats
    only within one document stays.  Words are split at ASCII white space.  Null and
    empty texts have no words.  Rows that repeat a doc_id must repeat its text too,
    and lose the same words; rows without a doc_id keep everything.  Other columns
    are ignored; an empty table gives no rows.
    """

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches):
            texts = [(text or b"").split()
                     for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            sizes = list(map(len, texts))
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    change = np.zeros(sizes[i] + 1, np.int64)
                    np.add.at(change, [span["start"] for span in spans], 1)
                    np.add.at(change, [span["stop"] for span in spans], -1)
                    starts, stops = runs(np.cumsum(change[:-1]) == 0)
                    texts[i] = [word for a, b in zip(starts.tolist(), stops.tolist())
                                for word in texts[i][a:b]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array([size - len(words) for size, words in zip(sizes, texts)], pa.int64()),
                 pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (documents.join(repeated_spans(documents), "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(removed, "doc_id long, n_words long, n_removed long, text string"))
