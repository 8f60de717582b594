"""Language identification with character language models.

One interpolated Kneser-Ney trigram model per language, learnt from all
labelled texts given.  A text gets the language whose model needs the fewest
bits per letter; a text whose letters follow no language's order is rejected.  Where that
begins is set for each language by what the letters of its labelled texts cost, and what
the same letters cost in random order.

Letters are folded to 63 symbols (a-z keep one each, all others share the
rest) and everything between letters is one blank, so a model has at most 64**3
trigrams whatever it learns from.  That bounds what is sent to the executors:
about 3 MB a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches as arrow

SYMBOLS = 64
UNKNOWN = "und"
#: Standard errors of a text's mean that its length may add to the limit of rejection.
REACH = 4
#: Marks the seam between texts; two of them keep a text's contexts its own.
SEAM = 255


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of every code point: 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    table[letters] = 27 + (letters * 2654435761 >> 16) % (SYMBOLS - 27)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[0] = SEAM
    return table


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigrams of some texts as numbers, whose text each is of, and the letters by text."""
    lowered = [text.lower().replace("\0", " ") for text in texts]
    points = np.frombuffer(("\0\0" + "\0\0".join(lowered) + "\0\0")
                           .encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = symbol_table()[points]
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 2
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    symbols = symbols[2:]  # each text is now followed by its two seams
    before = np.concatenate([[SEAM], symbols[:-1]]).astype(np.uint8)
    kept = (symbols != 0) | ((before != 0) & (before != SEAM))
    symbols, owner = symbols[kept], owner[kept]
    seam = symbols == SEAM
    letters = np.bincount(owner[(symbols != 0) & ~seam], minlength=len(texts))
    symbols = np.where(seam, 0, symbols).astype(np.int32)
    grams = symbols.copy()
    grams[1:] += symbols[:-1] << 6
    grams[2:] += symbols[:-2] << 12
    return grams[~seam], owner[~seam], letters


@dataclass
class LanguageModel:
    """A model as sorted arrays of hashes (packed symbols) with their values."""

    trigrams: np.ndarray   # seen, sorted
    probability: np.ndarray
    contexts: np.ndarray   # seen pairs of symbols, sorted
    backoff: np.ndarray    # weight of the shorter context
    bigrams: np.ndarray    # probability of every pair, the shorter context's
    limit: float = 0.0     # bits a letter beyond which an endless text is rejected
    spread: float = 0.0    # standard deviation of a single letter's bits

    def table(self) -> np.ndarray:
        """Bits of every possible trigram, found in the sorted arrays once."""
        every = np.arange(SYMBOLS**3)
        context = every >> 6
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        weight = np.where(self.contexts[at] == context, self.backoff[at], 1.0)
        chance = weight * self.bigrams[every & (SYMBOLS**2 - 1)]
        at = np.minimum(np.searchsorted(self.trigrams, every), len(self.trigrams) - 1)
        chance += np.where(self.trigrams[at] == every, self.probability[at], 0.0)
        return -np.log2(chance).astype(np.float32)


    def calibrate(self, counts: np.ndarray) -> None:
        """Set the limit halfway from the labelled texts' mean to that of their letters shuffled."""
        bits = self.table().astype(float)
        of_texts = bits[self.trigrams]
        usual = np.average(of_texts, weights=counts)
        share = np.bincount(self.trigrams & (SYMBOLS - 1), counts, SYMBOLS) / counts.sum()
        shuffled = bits.reshape(SYMBOLS, SYMBOLS, SYMBOLS) @ share @ share @ share
        self.limit = float(usual + shuffled) / 2
        self.spread = float(np.sqrt(np.average((of_texts - usual)**2, weights=counts)))


def discount(counts: np.ndarray) -> float:
    """The absolute discount that the numbers of ones and twos suggest."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * twice) if once and twice else 0.5


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The interpolated model of one language from its trigram counts."""
    seen = np.zeros(SYMBOLS**3)
    seen[grams] = counts
    seen = seen.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = (seen > 0).sum(axis=0).astype(float)  # different symbols before each pair
    singles = (pairs > 0).sum(axis=0) + 1.0
    singles /= singles.sum()
    of_pair = pairs.sum(axis=1, keepdims=True)
    cut = discount(pairs[pairs > 0])
    bigrams = np.where(of_pair > 0, (np.maximum(pairs - cut, 0) + cut * (pairs > 0).sum(
        axis=1, keepdims=True) * singles) / np.maximum(of_pair, 1), singles)
    of_context = seen.sum(axis=2)
    cut = discount(counts)
    weight = cut * (seen > 0).sum(axis=2) / np.maximum(of_context, 1)
    contexts = np.flatnonzero(of_context.ravel())
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    model = LanguageModel(grams, (counts - cut) / of_context.ravel()[grams >> 6], contexts,
                          weight.ravel()[contexts], bigrams.ravel())
    model.calibrate(counts)
    return model


def learn(labelled: DataFrame) -> dict[str, LanguageModel]:
    """A model for each value of ``lang`` from all rows with ``text`` and ``lang``.

    Rows with a null in either column teach nothing.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in arrow.slices(batches):
            languages, index = np.unique(
                np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            grams, owner, _ = trigrams(arrow.texts(batch.column("text")))
            # one count for all languages of the slice
            counts = np.bincount(index[owner] * SYMBOLS**3 + grams,
                                 minlength=len(languages) * SYMBOLS**3).reshape(len(languages), -1)
            for language, count in zip(languages.tolist(), counts):
                totals[language] = totals[language] + count if language in totals else count
        for language, count in totals.items():
            seen = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                 pa.array(count[seen].astype(np.int64))], ["lang", "gram", "n"])

    counts = (labelled.select("text", F.col("lang").cast("string").alias("lang"))
              .dropna().mapInArrow(counted, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    return {language: kneser_ney(rows["gram"].to_numpy(), rows["n"].to_numpy(float))
            for language, rows in counts.groupby("lang")}


class Identifier:
    """The models of all languages, laid out for scoring."""

    def __init__(self, models: dict[str, LanguageModel]):
        self.names = np.array([*sorted(models), UNKNOWN], object)
        self.tables = [models[name].table() for name in self.names[:-1]]
        self.limits = np.array([models[name].limit for name in self.names[:-1]] + [0.0])
        self.spreads = np.array([models[name].spread for name in self.names[:-1]] + [0.0])

    def of(self, column: pa.Array) -> dict[str, pa.Array]:
        """lang_pred, score, bits and rejected of every text."""
        count = len(column)
        grams, owner, letters = trigrams(arrow.texts(column))
        length = np.maximum(np.bincount(owner, minlength=count), 1)
        known = (letters > 0) & bool(self.tables)
        bits = np.array([np.bincount(owner, table[grams], count) / length for table in self.tables]
                        or [np.zeros(count)])
        best = np.where(known, bits.argmin(axis=0), len(self.names) - 1)
        least = bits.min(axis=0)
        rejected = ~known | (least > self.limits[best] + REACH * self.spreads[best] / np.sqrt(length))
        return {"lang_pred": pa.array(self.names[best], pa.string()),
                "score": pa.array(np.where(known, 1 / np.exp2(least - bits).sum(axis=0), 0.0)),
                "bits": pa.array(least, mask=~known), "rejected": pa.array(rejected)}


def identify(documents: DataFrame, models: dict[str, LanguageModel]) -> DataFrame:
    """doc_id, lang_pred, score, bits and rejected of every document.

    ``bits``: the best model's cross-entropy per symbol; ``score``: that model's
    share of the likelihood of an average symbol.  Texts that are null or have
    no letter get lang_pred "und", score 0, null bits, and are rejected, as are
    texts above their language's limit, which is the wider the shorter a text is.  Ties go to the first language by
    name.  With no model every text is "und".  Only doc_id and text are read;
    repeated rows are scored each for itself.
    """
    sent = documents.sparkSession.sparkContext.broadcast(models)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(sent.value)
        for batch in arrow.slices(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id")} | identifier.of(batch.column("text")))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scored, "doc_id long, lang_pred string, score double, bits double, rejected boolean")


def recognised(documents: DataFrame, models: dict[str, LanguageModel]) -> DataFrame:
    """The documents that ``identify`` does not reject, with all their columns.

    A null ``lang`` becomes the language found; other values stay as they are.
    """
    sent = documents.sparkSession.sparkContext.broadcast(models)
    at = documents.columns.index("lang")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(sent.value)
        for batch in arrow.slices(batches):
            found = identifier.of(batch.column("text"))
            language = pc.coalesce(batch.column(at), found["lang_pred"])
            yield batch.set_column(at, "lang", language).filter(pc.invert(found["rejected"]))

    return documents.mapInArrow(kept, documents.schema)
