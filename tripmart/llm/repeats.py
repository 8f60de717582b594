"""Removal of long passages that repeat, within a document or across documents.

Every byte is removed that lies in a string of ``length`` bytes (``LENGTH`` unless
stated) which also starts anywhere else.  The work is a suffix sort that compares by hashes:

1.  Each document's prefix polynomial hashes give the hash of any substring at
    once.  Every window is assigned to its anchor: of all strings of a quarter of
    the window's length in it, the one with the least hash.
    Equal windows have equal anchors, so windows need comparing only with those
    of the same anchor, and neighbouring windows mostly share theirs: a document
    gives about one row for 150 bytes.
2.  Anchors that occur once are done.  Stretches that are equal as a whole are
    represented by one of them from here on.
3.  The suffixes that begin at the same anchor are merge-sorted.  Two suffixes
    are compared by a binary search for their common extension on the prefix
    hashes.  A match is extended to the left in the same way, and verified on
    the bytes themselves before it counts.
4.  An anchor with very many different surroundings, say a notice that stands in
    most documents, is not sorted in one task.  Its windows are counted by two
    independent hashes in a grouped count, which is combined before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches as arrow
from tripmart.llm.storage import written

#: Bytes of a string that must not repeat; anchors within it have a quarter of that.
LENGTH = 400
#: Bytes hashed at a time; longer texts are hashed in stretches that overlap.
STRETCH = 1 << 18
#: Windows in a row at most: texts with a short period have one anchor throughout.
WINDOWS_IN_ROW = 400
#: Suffixes of an anchor up to which all pairs are extended; beyond, windows are counted.
PAIRED_SUFFIXES = 16
#: Different surroundings of an anchor that one task sorts.
SORTED_STRETCHES = 1000

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
INVERSE = pow(BASE, -1, 1 << 64)
#: A random 64-bit number for each byte, for two independent hashes.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, (2, 256)).astype(np.uint64)


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    found = np.full(size, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


class PrefixHashes:
    """Hashes of all prefixes of some bytes, and from them of any substring."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES[0]):
        room = 1 << max(18, int(len(data)).bit_length())
        self.inverse = powers(INVERSE, room)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers(BASE, room)[:len(data)], out=self.prefix[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the substrings from ``starts`` on."""
        return (self.prefix[starts + lengths] - self.prefix[starts]) * self.inverse[starts]

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        count = len(self.prefix) - length
        return (self.prefix[length:] - self.prefix[:count]) * self.inverse[:count]


def scrambled(hashes: np.ndarray) -> np.ndarray:
    """The same hashes with all bits mixed, so that the least is a random choice."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(MASK))
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:count], from_left[width - 1:width - 1 + count])


def stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Bytes to hash together: doc_ids, where each begins in its text, the bytes, their offsets."""
    for batch in arrow.slices(batches, limit=STRETCH):
        data, offsets = arrow.byte_view(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        if len(ids) > 1 or len(data) <= 2 * STRETCH:
            yield ids, np.zeros(len(ids), np.int64), data, offsets
            continue
        for start in range(0, len(data), STRETCH):
            part = data[start:start + STRETCH + length - 1]
            yield ids, np.array([start]), part, np.array([0, len(part)])


def anchored_windows(documents: DataFrame, length: int) -> DataFrame:
    """All windows, a row for those in a row that share their anchor.

    anchor: its hash; content: hash of all that the windows cover; start: of the
    first window; windows: how many; inner: whether the anchor occurs there twice.
    """

    anchor_bytes = length // 4

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, begins, data, offsets in stretches(batches, length):
            if len(data) < length:
                continue
            hashes = PrefixHashes(data)
            grams = scrambled(hashes.all_of(anchor_bytes))
            least = sliding_least(grams, length - anchor_bytes + 1)
            counts = np.maximum(np.diff(offsets) - length + 1, 0)
            skipped = np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
            starts = np.arange(len(skipped)) + skipped
            if not len(starts):
                continue
            owner = np.repeat(np.arange(len(ids)), counts)
            value = least[starts]
            new = np.concatenate([[True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])])
            first = np.flatnonzero(new)
            since = np.arange(len(starts)) - np.repeat(first, np.diff([*first, len(starts)]))
            first = np.flatnonzero(since % WINDOWS_IN_ROW == 0)
            size = np.diff([*first, len(starts)])
            start, anchor = starts[first], value[first]
            last = start + size + length - anchor_bytes
            inner = [np.count_nonzero(grams[a:b] == v) > 1
                     for a, b, v in zip(start.tolist(), last.tolist(), anchor)]
            content = scrambled(hashes.of(start, size + length - 1)) + size.astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(ids[owner[first]]), pa.array(start - offsets[owner[first]] + begins[owner[first]]),
                 pa.array(size.astype(np.int32)), pa.array(inner, pa.bool_())],
                ["anchor", "content", "doc_id", "start", "windows", "inner"])

    return documents.mapInArrow(find, "anchor long, content long, doc_id long, start long, "
                                      "windows int, inner boolean")


class Suffixes:
    """Suffixes of a few stretches of text that share an anchor."""

    def __init__(self, stretches: list[bytes], length: int = LENGTH):
        self.length, self.anchor_bytes = length, length // 4
        self.ends = np.cumsum([len(x) for x in stretches]).tolist()
        self.begins = [0, *self.ends[:-1]]
        self.bytes = b"".join(stretches)
        self.data = np.frombuffer(self.bytes, np.uint8)
        self.hashes = PrefixHashes(self.data)
        self.prefix = self.hashes.prefix.tolist()

    def extension(self, a: int, b: int, most: int, step: int = 1) -> int:
        """How far the text agrees from a and b on, to the right or (step -1) to the left."""
        prefix, low, high = self.prefix, 0, most
        shift = pow(BASE, b - a, 1 << 64) if b >= a else pow(INVERSE, a - b, 1 << 64)
        while low < high:
            n = (low + high + 1) // 2
            if step > 0:
                same = ((prefix[a + n] - prefix[a]) * shift - prefix[b + n] + prefix[b]) & MASK == 0
            else:
                same = ((prefix[a] - prefix[a - n]) * shift - prefix[b] + prefix[b - n]) & MASK == 0
            low, high = (n, high) if same else (low, n - 1)
        return low

    def compare(self, a: tuple[int, int], b: tuple[int, int]) -> int:
        """Order of two suffixes, given as (stretch, position)."""
        room = min(self.ends[a[0]] - a[1], self.ends[b[0]] - b[1])
        n = self.extension(a[1], b[1], room)
        if n == room:
            return (self.ends[a[0]] - a[1]) - (self.ends[b[0]] - b[1])
        return self.bytes[a[1] + n] - self.bytes[b[1] + n]

    def repeated(self, anchor: int) -> np.ndarray:
        """Which positions start a window that occurs elsewhere in these stretches too."""
        found = np.zeros(len(self.data), bool)
        grams = scrambled(self.hashes.all_of(self.anchor_bytes))
        at = np.flatnonzero(grams == np.uint64(anchor & MASK))
        owner = np.searchsorted(self.ends, at, side="right")
        whole = at + self.anchor_bytes <= np.array(self.ends)[owner]
        suffixes = list(zip(owner[whole].tolist(), at[whole].tolist()))
        if len(suffixes) > PAIRED_SUFFIXES:
            return self.counted()
        order = sorted(suffixes, key=cmp_to_key(self.compare))  # a merge sort
        for i, (mine, a) in enumerate(order):
            right = self.length * 3
            for j in range(i + 1, len(order)):
                other, b = order[j]
                near, next_to = order[j - 1]
                right = min(right, self.extension(next_to, b, min(
                    self.ends[near] - next_to, self.ends[other] - b)))
                if right < self.anchor_bytes:
                    break
                left = self.extension(a, b, min(a - self.begins[mine], b - self.begins[other]), -1)
                if left + right >= self.length and \
                        self.bytes[a - left:a + right] == self.bytes[b - left:b + right]:
                    found[a - left:a + right - self.length + 1] = True
                    found[b - left:b + right - self.length + 1] = True
        return found

    def counted(self) -> np.ndarray:
        """The same for many suffixes: equal windows by two independent hashes."""
        found = np.zeros(len(self.data), bool)
        starts = np.concatenate([np.arange(a, b - self.length + 1)
                                 for a, b in zip(self.begins, self.ends)])
        one, two = window_hashes(self.data, starts, self.length)
        order = np.lexsort((two, one))
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        found[starts[order[1:][same]]] = found[starts[order[:-1][same]]] = True
        return found


def window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the windows from ``starts`` on."""
    return tuple(scrambled(PrefixHashes(data, values).of(starts, length)) for values in BYTE_VALUES)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true flags begin and end."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


SPANS = "array<struct<start: long, stop: long>>"


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id and the byte ranges that repeated windows cover, for documents that have any."""
    spark = documents.sparkSession
    rows = written(spark, anchored_windows(documents, length), "windows")
    shared = (rows.groupBy("anchor").agg(F.count("*").alias("n"), F.max("inner").alias("inner"))
              .filter("n > 1 or inner").select("anchor"))
    rows = written(spark, rows.join(shared, "anchor"), "shared-windows")
    kinds = rows.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("inner").alias("inner"),
        F.min(F.struct("doc_id", "start", "windows")).alias("first"))
    kinds = written(spark, kinds, "kinds")
    mixed = (kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.max("inner").alias("inner"))
             .filter("n > 1 or inner").select("anchor", (F.col("n") > SORTED_STRETCHES).alias("crowded")))
    wanted = (kinds.join(mixed, "anchor").groupBy(F.col("first.doc_id").alias("doc_id"))
              .agg(F.collect_list(F.struct("anchor", "content", "first.start", "first.windows",
                                           "crowded")).alias("pieces")))
    pieces = documents.join(wanted, "doc_id").select("text", "pieces")
    partial = sorted_stretches(pieces, length).union(counted_windows(pieces, length))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"),
                             (F.col("windows") + length - 1).cast("long").alias("stop")))
    spans = (kinds.select("anchor", "content", "copies")
             .join(partial, ["anchor", "content"], "left").filter("copies > 1 or size(spans) > 0"))
    return (rows.join(spans, ["anchor", "content"])
            .withColumn("span", F.explode(F.when(F.col("copies") > 1, whole).otherwise(F.col("spans"))))
            .groupBy("doc_id").agg(F.collect_list(F.struct(
                (F.col("start") + F.col("span.start")).alias("start"),
                (F.col("start") + F.col("span.stop")).alias("stop"))).alias("spans")))


def cut_out(pieces: DataFrame, length: int, crowded: bool) -> DataFrame:
    """The bytes of the stretches whose anchors are crowded, or of all others."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches):
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                   batch.column("pieces").to_pylist()):
                found = [x for x in found if x["crowded"] == crowded]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["anchor"] for x in found], pa.int64()),
                     pa.array([x["content"] for x in found], pa.int64()),
                     pa.array([text[x["start"]:x["start"] + x["windows"] + length - 1]
                               for x in found], pa.binary())],
                    ["anchor", "content", "bytes"])

    return pieces.mapInArrow(cut, "anchor long, content long, bytes binary")


def sorted_stretches(pieces: DataFrame, length: int) -> DataFrame:
    """The repeated ranges of each stretch, from a suffix sort around each anchor."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of(group: list[dict]) -> pa.RecordBatch:
            suffixes = Suffixes([x["bytes"] for x in group], length)
            found = suffixes.repeated(group[0]["anchor"])
            spans = []
            for begin, end in zip(suffixes.begins, suffixes.ends):
                starts, stops = runs(found[begin:end])
                spans.append([{"start": a, "stop": b + length - 1}
                              for a, b in zip(starts.tolist(), stops.tolist())])
            return pa.RecordBatch.from_arrays(
                [pa.array([x["anchor"] for x in group], pa.int64()),
                 pa.array([x["content"] for x in group], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                ["anchor", "content", "spans"])

        group: list[dict] = []
        for batch in arrow.slices(batches, "bytes"):
            for row in batch.to_pylist():
                if group and group[0]["anchor"] != row["anchor"]:
                    yield of(group)
                    group = []
                group.append(row)
        if group:
            yield of(group)

    return (cut_out(pieces, length, crowded=False).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(sort, f"anchor long, content long, spans {SPANS}"))


def counted_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many stretches, a row for each window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
                starts = np.arange(len(data) - length + 1)
                one, two = window_hashes(np.frombuffer(data, np.uint8), starts, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), anchor)), pa.array(np.full(len(starts), content)),
                     pa.array(starts), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                    ["anchor", "content", "start", "one", "two"])

    found = cut_out(pieces, length, crowded=True).mapInArrow(
        windows, "anchor long, content long, start long, one long, two long")
    again = found.groupBy("one", "two").agg(F.count("*").alias("n")).filter("n > 1").select("one", "two")
    return found.join(again, ["one", "two"]).groupBy("anchor", "content").agg(F.collect_list(
        F.struct("start", (F.col("start") + length).alias("stop"))).alias("spans"))


def cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes outside all spans, how many are gone, and in how many runs."""
    if not spans:
        return text, 0, 0
    change = np.zeros(len(text) + 1, np.int32)
    for span in spans:
        change[span["start"]] += 1
        change[span["stop"]] -= 1
    gone = np.cumsum(change[:-1]) > 0
    return (np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), len(runs(gone)[0]))


def without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the bytes left) of every document.

    Texts count as UTF-8 bytes, null as empty; a match never crosses documents.
    All copies of a repeated string are removed, the first too.  ``n_spans``
    counts runs of removed bytes.  Rows that repeat a doc_id must repeat its text
    too; the text then counts as standing elsewhere as well.  Columns other than
    doc_id and text are ignored; an empty table gives no rows.
    """

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            kept, gone, parts = zip(*map(cut, texts, batch.column("spans").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                 pa.array(gone, pa.int64()), pa.array(parts, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (documents.join(repeated_spans(documents), "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def cleaned(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with all their columns, without text that repeats for ``length`` bytes.

    As in ``without_repeats``, all copies go, the first too.  A character that is cut in two goes as a whole.  ``n_chars``, if there, is
    counted anew for texts that lost something.
    """
    short = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema, names = documents.schema, documents.columns
    free = "_" * (1 + max(map(len, names)))  # longer than any name that the documents have
    of, cuts = f"{free}of", f"{free}spans"
    found = repeated_spans(short, length).select(F.col("doc_id").alias(of), F.col("spans").alias(cuts))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches):
            columns = {name: batch.column(name) for name in names}
            texts, counts = batch.column("text").to_pylist(), []
            for i, spans in enumerate(batch.column(cuts).to_pylist()):
                if spans:
                    texts[i] = cut(texts[i].encode(), spans)[0].decode(errors="ignore")
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                counts = [len(text) if spans else old for text, spans, old in zip(
                    texts, batch.column(cuts).to_pylist(), columns["n_chars"].to_pylist())]
                columns["n_chars"] = pa.array(counts, columns["n_chars"].type)
            yield pa.RecordBatch.from_pydict(columns)

    return (documents.join(found, F.col("doc_id") == F.col(of), "left")
            .select(*names, cuts).mapInArrow(removed, schema))
