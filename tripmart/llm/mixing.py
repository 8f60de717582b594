"""Mixing sources to target weights, by words.

Every document gets a hash-random key.  Within each source the documents are
laid out in the order of their keys, running sums of their words are taken in
two levels (over ranges of keys, then inside the one range that holds the cut),
and the source is cut where its budget ends.  A source whose budget exceeds its
size is repeated in whole first.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import written

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: The most often that a source may be repeated.
MOST_REPEATS = 3
#: Ranges of keys per source: the top bits of a key.
RANGE_BITS = 12

SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space (null: 0)."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))) \
        .otherwise(0).cast("long")


def random_key(doc_id: Column) -> Column:
    """A number from 0 to 2**63 that looks random but is the same in every run."""
    return F.xxhash64(doc_id, F.lit("mix")).bitwiseAND(F.lit(2**63 - 1))


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
            most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    The words of all sources are shared out by weight; no source gets more than
    ``most`` times its size, and what is over is shared among the others.  With
    sources in the order of size by weight, the level at which the water stands
    is the highest that any prefix of full sources leaves to the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights)
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
            .withColumn("room", most * F.col("source_size"))
            .withColumn("full", F.sum("room").over(by_room) - F.col("room"))
            .withColumn("open", F.sum("weight").over(
                by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", F.max((F.col("total") - F.col("full")) / F.col("open"))
                        .over(everything))
            .withColumn("target", F.least(F.col("room").cast("double"),
                                          F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def cuts(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS,
         most: int = MOST_REPEATS) -> DataFrame:
    """Where each source of ``rows`` (source, size, key) is cut; one row per source.

    ``epochs``: whole repeats; ``cut_key``: the documents before it are taken
    once more, and those at it share ``cut_words`` of their ``cut_size`` words.
    """
    span = F.shiftright("key", 63 - RANGE_BITS)
    ranges = rows.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words"))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    budget = F.floor("target").cast("long")
    wanted = (targets(sizes, weights, most)
              .withColumn("epochs", F.when(F.col("source_size") > 0,
                                           F.expr("floor(target) div source_size")).otherwise(0))
              .withColumn("rest", budget - F.col("epochs") * F.col("source_size")))
    along = Window.partitionBy("source").orderBy("span")
    edge = (ranges.withColumn("before", F.sum("words").over(along) - F.col("words"))
            .join(wanted.select(F.col("source").alias("of"), "rest"),
                  F.col("source").eqNullSafe(F.col("of")))
            .filter((F.col("before") < F.col("rest"))
                    & (F.col("rest") <= F.col("before") + F.col("words")))
            .select("of", F.col("span").alias("edge"), "before", "rest"))
    at_key = Window.partitionBy("of").orderBy("key")
    inside = (rows.withColumn("span", span)
              .join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("span") == F.col("edge")))
              .groupBy("of", "before", "rest", "key").agg(F.sum("size").alias("cut_size"))
              .withColumn("start", F.col("before") + F.sum("cut_size").over(at_key)
                          - F.col("cut_size"))
              .filter((F.col("start") < F.col("rest"))
                      & (F.col("rest") <= F.col("start") + F.col("cut_size")))
              .select("of", F.col("key").alias("cut_key"), "cut_size",
                      (F.col("rest") - F.col("start")).alias("cut_words")))
    return (wanted.join(inside, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "epochs",
                    F.coalesce("cut_key", F.lit(-1)).alias("cut_key"), "cut_size", "cut_words"))


def _sized(documents: DataFrame) -> DataFrame:
    """doc_id, source, size and key of every document, in the shared folder."""
    return written(documents.sparkSession, documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"), random_key(F.col("doc_id")).alias("key")), "sizes")


def _with_cut(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Each row beside its source's cut; Spark sends the written table of cuts along if small."""
    place = written(rows.sparkSession, found, "cuts").withColumnRenamed("source", "cut_source")
    return rows.join(place, F.col("source").eqNullSafe(F.col("cut_source"))).drop("cut_source")


#: Words that a document at the cut gives beyond whole repeats.
AT_THE_CUT = "size * cut_words div cut_size"


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS,
        most: int = MOST_REPEATS) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken.

    ``taken`` counts words, repeats included.  A source's words taken add up to
    its target, rounded down; the document at the cut gives only the words still
    wanted.  Nulls in ``source`` are a source of their own, the last; null or
    blank texts have size 0 and give nothing.  Rows that repeat a doc_id share
    its key: at the cut they share the words in proportion.  Other columns are
    ignored; an empty table gives no rows.
    """
    rows = _sized(documents)
    once = F.when(F.col("key") < F.col("cut_key"), F.col("size")) \
        .when(F.col("key") == F.col("cut_key"), F.expr(AT_THE_CUT)).otherwise(0)
    return _with_cut(rows, cuts(rows, weights, most)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + once).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                    most: int = MOST_REPEATS) -> DataFrame:
    """The mixture itself: documents as often as the mix takes them, all columns unchanged.

    Texts stay whole.  The document at a source's cut comes once more if at least half
    of it fits the budget, so a source misses its target by half a document at most.
    Needs doc_id, text and source; ``mix`` says what happens to nulls and repeated rows.
    """
    found = cuts(_sized(documents), weights, most)
    rows = documents.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
                            random_key(F.col("doc_id")).alias("key"))
    fits = (F.col("key") == F.col("cut_key")) & (2 * F.col("cut_words") >= F.col("cut_size"))
    once_more = F.coalesce((F.col("key") < F.col("cut_key")) | fits, F.lit(False)).cast("int")
    return (_with_cut(rows, found).withColumn("copies", (F.col("epochs") + once_more).cast("int"))
            .filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
