"""Toxicity scores from a subsequence-kernel support vector machine.

Two passages are similar if they share letters in the same order, even with gaps:
the kernel compares their subsequences of three letters, and each letter that a
subsequence spans lowers its weight.  So an insult with letters put in between
still looks like itself.  The support vector machine works on the passages'
similarity to a few hundred landmarks (the Nystroem approximation).

Passages are words, pairs of neighbouring words, and longer runs of short ones,
with the spaces passed over: an insult can be spaced out, or lie in words that
are harmless by themselves.

Labels are given for whole texts, so the machine also learns which passage of a
toxic text made it so: it starts from those most typical of toxic texts, and
then trains and chooses anew in turns; passages that hardly any other text has
stay chosen.  A text is scored by its two worst passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches as arrow

#: Labelled texts of each class to learn from.
TEXTS_PER_CLASS = 2500
#: Letters of the longest run of three or more words.
RUN = 12
#: Factor for each letter that a subsequence spans, and the most letters it may span.
DECAY, SPAN = 0.7, 5
#: Landmarks, rounds of choosing and training, and the weight of a wide margin.
LANDMARKS, ROUNDS, MARGIN_WEIGHT = 450, 4, 1e-4
#: A passage tells a toxic text if so many have it, and their share is so many times the others'.
SEEN_OFTEN, TELLING_RATIO = 5, 20
#: Passages beyond this length count as if they had it when similarity is scaled.
FULL_LENGTH = 9
#: Text bytes that are scored at a time, and scores that differ by less are of the same passage.
PART_BYTES, SAME = 1 << 20, 1e-5

SYMBOLS = 32
#: Offsets of the second and third letter of a subsequence.
GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def _symbols() -> np.ndarray:
    """a-z keep a symbol each, other letters share the rest; no letter has 0."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    table[letters] = 27 + letters % (SYMBOLS - 27)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


#: A letter of each symbol.
LETTERS = ["", *"abcdefghijklmnopqrstuvwxyz",
           *(next(chr(i) for i in range(0xE0, 0xF6) if i % (SYMBOLS - 27) == k) for k in range(SYMBOLS - 27))]


def _spaces() -> np.ndarray:
    table = np.zeros(0x110000, bool)
    table[[i for i in range(0x110000) if chr(i).isspace()]] = True
    return table


def _norms() -> np.ndarray:
    """What scales a passage's weights, by its letters and the mark before them."""
    norm = np.zeros(FULL_LENGTH + 2)
    for length in range(FULL_LENGTH + 2):
        norm[length] = sum(max(0, length - b) * DECAY ** (2 * b - 4) for _, b in GAPS)
    return 1 / np.sqrt(np.maximum(norm, 1))


class Subsequences:
    """Numbers for the gapped subsequences of passages."""

    def __init__(self):
        self.table, self.spaces, self.norms = _symbols(), _spaces(), _norms()

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each subsequence's word, number and weight; weights are scaled by word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        points = np.frombuffer(("\n" + "\n".join(words)).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, begins = self.table[points].astype(np.int32), points == 10
        owner = np.repeat(np.arange(len(words)), lengths)
        kept = begins | (symbols > 0)  # what is put between letters is passed over
        symbols, owner = symbols[kept], owner[kept]
        found = []
        for a, b in GAPS:
            whole = np.flatnonzero(owner[b:] == owner[:-b]) if len(owner) > b else owner[:0]
            number = symbols[whole] << 10 | symbols[whole + a] << 5 | symbols[whole + b]
            found.append((owner[whole], number, np.full(len(whole), DECAY ** (b - 2))))
        word, number, weight = (np.concatenate(x) for x in zip(*found))
        size = np.bincount(owner, minlength=len(words))
        return word, number, weight * self.norms[np.minimum(size, FULL_LENGTH + 1)][word]


def _mixed(digests: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    digests = (digests + symbols.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return digests ^ digests >> np.uint64(29)


class Passages:
    """The letters of texts without what stands between them, and where words begin.

    A passage is known by its first word and its number of words.
    """

    def __init__(self, subsequences: Subsequences, texts: list[str]):
        self.norms, self.count = subsequences.norms, len(texts)
        lowered = [text.lower() for text in texts]
        self.different = np.array([len(set(text.split())) for text in lowered], float)
        points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = subsequences.table[points]
        letters = np.flatnonzero(symbols)
        word = np.cumsum(subsequences.spaces[points], dtype=np.int32)[letters]
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        ends_of_texts = np.cumsum(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1)
        self.text = np.searchsorted(ends_of_texts, letters[begins], side="right")
        self.symbols = symbols[letters]
        self.begins = np.append(begins, len(letters))

    def runs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Numbers of words, and the first words of the passages that have so many."""
        for words in range(1, RUN + 1):
            first = np.arange(max(len(self.text) - words + 1, 0))
            same = self.text[first] == self.text[first + words - 1]
            if words > 2:
                same &= self.begins[first + words] - self.begins[first] <= RUN
            yield words, first[same]

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        """First words and numbers of words of all passages, text by text."""
        runs = list(self.runs())
        first = np.concatenate([x for _, x in runs]).astype(np.int32)
        words = np.repeat(np.arange(1, len(runs) + 1, dtype=np.int8), [len(x) for _, x in runs])
        order = np.argsort(self.text[first], kind="stable")
        return first[order], words[order]

    def digests(self, first: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Equal for passages of equal letters, and hardly ever for others."""
        begin, end = self.begins[first], self.begins[first + words]
        found = np.zeros(len(first), np.uint64)
        for at in range(int((end - begin).max(initial=0))):
            inside = np.flatnonzero(begin + at < end)
            if len(inside) < len(first):
                found[inside] = _mixed(found[inside], self.symbols[begin[inside] + at])
            else:
                found = _mixed(found, self.symbols[begin + at])
        return found

    def string(self, first: int, words: int) -> str:
        """The passage in letters that have the same symbols."""
        return "".join(LETTERS[i] for i in self.symbols[self.begins[first]:self.begins[first + words]])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Scores by number of words and first word; -inf where no passage counts.

        Of several words only what they say together counts: if one of them has
        half the score by itself, it stands for the passage.
        """
        symbols = np.append(self.symbols, np.zeros(SPAN, np.uint8)).astype(np.int32)
        size, start = len(self.symbols), self.begins[:-1]
        inside = np.zeros((SPAN, size + 1))
        marked = np.zeros((SPAN, len(start)))  # subsequences that begin with the mark before a word
        for a, b in GAPS:
            number = symbols[:size] << 10 | symbols[a:size + a] << 5 | symbols[b:size + b]
            inside[b, 1:] += weights[number] * DECAY ** (b - 2)
            marked[b] += weights[symbols[start + a - 1] << 5 | symbols[start + b - 1]] * DECAY ** (b - 2)
        inside, marked = np.cumsum(inside, axis=1), np.cumsum(marked, axis=0)
        found = np.full((RUN, len(start)), -np.inf)
        worst = np.zeros(0)
        for words, first in self.runs():
            begin, end = self.begins[first], self.begins[first + words]
            value = marked[np.minimum(end - begin, SPAN - 1), first]
            for b in range(2, SPAN):
                value = value + inside[b, np.maximum(end - b, begin)] - inside[b, begin]
            value *= self.norms[np.minimum(end - begin + 1, FULL_LENGTH + 1)]
            if words == 1:
                worst = value
            else:
                worst = np.maximum(worst[:-1], found[0, words - 1:])
                value[2 * worst[first] >= value] = -np.inf
            found[words - 1, first] = value
        return found

    def features(self, weights: np.ndarray) -> np.ndarray:
        """What a text's score depends on: 1, its two worst passages, and the log of its different words.

        The two neither overlap nor are the same; one that is missing counts as 0.
        """
        out = np.column_stack([np.ones(self.count), np.zeros((self.count, 2)), np.log1p(self.different)])
        if not len(self.text):
            return out
        scores = self.scores(weights)
        begins = np.flatnonzero(np.diff(self.text, prepend=-1))
        texts = self.text[begins]
        place = np.repeat(np.arange(len(texts)), np.diff(np.append(begins, len(self.text))))
        best = scores.max(axis=0)
        top = np.maximum.reduceat(best, begins)
        out[texts, 1] = top
        hits = np.flatnonzero(best == top[place])
        hits = hits[np.unique(place[hits], return_index=True)[1]]
        length = scores[:, hits].argmax(axis=0) + 1
        scores[np.abs(scores - top[place]) < SAME] = -np.inf
        for words in range(1, RUN + 1):
            for shift in range(1 - words, RUN):
                first = hits + shift
                over = (shift < length) & (first >= 0) & (first < len(best))
                over[over] = self.text[first[over]] == texts[over]
                scores[words - 1, first[over]] = -np.inf
        second = np.maximum.reduceat(scores.max(axis=0), begins)
        out[texts, 2] = np.where(np.isfinite(second), second, 0)
        return out


@dataclass
class ToxicityModel:
    """Weights of the subsequences, and how a text's worst passages become a score."""

    weights: np.ndarray
    of_text: np.ndarray  # weights of a text's features

    def score(self, passages: Passages) -> np.ndarray:
        at = passages.features(self.weights) @ self.of_text
        return 1 / (1 + np.exp(-np.clip(at, -50, 50)))


def support_vectors(features: np.ndarray, labels: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method."""
    signs = np.where(labels, 1.0, -1.0)
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        inside = signs * (features @ weights) < 1
        x = features[inside] * cost[inside, None]
        new = np.linalg.solve(x.T @ features[inside] + MARGIN_WEIGHT * np.eye(len(weights)),
                              x.T @ signs[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def logistic(features: np.ndarray, labels: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -50, 50)))
        slope = features.T @ (cost * (labels - chance)) - 1e-2 * weights
        curve = (features * (cost * chance * (1 - chance))[:, None]).T @ features
        weights = weights + np.linalg.solve(curve + 1e-2 * np.eye(len(weights)), slope)
    return weights


def train(texts: list[str], toxic: np.ndarray, share: float) -> ToxicityModel:
    """The model from texts; ``share``: of all texts that are toxic."""
    subsequences = Subsequences()
    # in parts, as the arrays of all letters at once would be large
    part_of = np.cumsum([len(text) for text in texts]) // PART_BYTES
    borders = [*np.flatnonzero(np.diff(part_of, prepend=-1)), len(texts)]
    parts = [Passages(subsequences, texts[i:j]) for i, j in zip(borders, borders[1:])]
    places = [passages.all() for passages in parts]
    ends = np.cumsum([len(first) for first, _ in places])
    digests = np.concatenate([passages.digests(*place) for passages, place in zip(parts, places)])
    order = np.argsort(digests)
    digests = digests[order]
    new = np.ones(len(order), bool)
    new[1:] = digests[1:] != digests[:-1]
    del digests
    example, member = order[new], np.empty(len(order), np.int32)
    member[order] = np.cumsum(new, dtype=np.int32) - 1
    del order, new
    size, members = len(example), np.split(member, ends[:-1])
    bad, good = np.zeros(size, np.int32), np.zeros(size, np.int32)
    for passages, border, (first, _), own in zip(parts, borders, places, members):
        text = passages.text[first]
        once = np.unique(own * np.int64(passages.count) + text)  # a passage counts once for a text
        flags = toxic[border + once % passages.count]
        np.add.at(bad, once[flags] // passages.count, 1)
        np.add.at(good, once[~flags] // passages.count, 1)
    typical = np.log((bad + 0.1) / (good + 0.5)) * np.minimum(bad, 10)
    typical = typical.astype(np.float32)
    telling = np.flatnonzero((bad >= SEEN_OFTEN) & (
        bad / toxic.sum() > TELLING_RATIO * (good + 0.5) / (~toxic).sum()))

    def strings(chosen: np.ndarray) -> list[str]:
        found = []
        for i in example[chosen]:
            k = int(np.searchsorted(ends, i, side="right"))
            first, words = places[k]
            found.append(parts[k].string(*(int(x[i - ends[k]]) for x in (first, words))))
        return found

    def worst(scores: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The passages of the highest score in toxic and in other texts."""
        found: tuple[list, list] = ([], [])
        for passages, border, (first, _), own, values in zip(parts, borders, places, members, scores):
            if not len(first):
                continue
            text = passages.text[first]
            begins = np.flatnonzero(np.diff(text, prepend=-1))
            top = np.repeat(np.maximum.reduceat(values, begins), np.diff(np.append(begins, len(text))))
            hits = np.flatnonzero(values == top)
            hits = hits[np.unique(text[hits], return_index=True)[1]]
            flags = toxic[border + text[hits]]
            found[0].append(own[hits[flags]])
            found[1].append(own[hits[~flags]])
        return tuple(np.concatenate([np.zeros(0, np.int32), *x]) for x in found)

    random = np.random.default_rng(1)
    marks = np.unique(np.concatenate([np.argsort(-typical)[:LANDMARKS // 2],
                                      random.integers(0, size, LANDMARKS // 2)]))
    word, number, weight = subsequences.of(strings(marks))
    landmarks = np.zeros((len(marks), SYMBOLS**3), np.float32)
    np.add.at(landmarks, (word, number), weight)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    sound = values > 1e-5 * values.max()
    mapping = landmarks.T @ (vectors[:, sound] / np.sqrt(values[sound])).astype(np.float32)  # subsequence to feature

    def mapped(chosen: np.ndarray) -> np.ndarray:
        out = np.ones((len(chosen), mapping.shape[1] + 1))
        for start in range(0, len(chosen), 250):
            part = chosen[start:start + 250]
            word, number, weight = subsequences.of(strings(part))
            dense = np.zeros((len(part), SYMBOLS**3), np.float32)
            np.add.at(dense, (word, number), weight)
            out[start:start + len(part), :-1] = dense @ mapping
        return out

    scores, negatives = (typical[own] for own in members), np.unique(random.integers(0, size, 3000))
    model = ToxicityModel(np.zeros(SYMBOLS**3), np.zeros(4))
    for _ in range(ROUNDS):
        guilty, innocent = worst(scores)
        negatives = np.unique(np.concatenate([negatives, innocent]))
        guilty, times = np.unique(np.concatenate([guilty, np.repeat(telling, bad[telling])]),
                                  return_counts=True)
        guilty, times = guilty[good[guilty] <= bad[guilty]], times[good[guilty] <= bad[guilty]]
        clean = np.setdiff1d(negatives[good[negatives] > 0], guilty)
        features = mapped(np.concatenate([guilty, clean]))
        cost = np.concatenate([times / max(times.sum(), 1), np.full(len(clean), 1 / max(len(clean), 1))])
        machine = support_vectors(features, np.arange(len(features)) < len(guilty), cost)
        model.weights = mapping @ machine[:-1]
        scores = (passages.scores(model.weights)[words - 1, first]
                  for passages, (first, words) in zip(parts, places))
    cost = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    model.of_text = logistic(np.concatenate([x.features(model.weights) for x in parts]), toxic.astype(float), cost)
    return model


def learn(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """The model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Learns from at most TEXTS_PER_CLASS labelled texts of each class, those
    whose ids have the least hashes, with all their words.  Null labels are left
    out.  None if a class has no text.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"),
                          (F.col("toxic") == 1).alias("toxic")).dropna()
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == flag).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(TEXTS_PER_CLASS) for flag in (True, False)]

    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # a bounded number of ids
            .select("doc_id", "toxic", "text").toArrow()
            .sort_by("doc_id"))
    toxic = np.array(rows["toxic"].to_pylist(), bool)
    if toxic.all() or not toxic.any():
        return None
    return train(arrow.texts(rows["text"]), toxic,
                 counts[True] / sum(counts.values()))


def scored(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is worse) of every document.

    Every word of a text counts, wherever it stands.  Null and blank texts score
    as texts without words; without a model every score is 0.  Only doc_id and
    text are read; repeated rows are scored each for itself.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, subsequences = sent.value, Subsequences()
        for batch in arrow.slices(batches, limit=PART_BYTES):
            if model is None:
                values = np.zeros(batch.num_rows)
            else:
                values = model.score(Passages(subsequences, arrow.texts(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)],
                                             ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")
