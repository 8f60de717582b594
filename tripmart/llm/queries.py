"""The operators applied to the delivered tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    blocks, bpe, html_text, language, licences, mixing, neighbours, periodic, repeats, simhash, topk,
    toxicity, word_windows)

#: One in this many rows is kept out of training, by the id's checksum.
FOLDS, HELD_OUT_FOLD = 4, 2
#: One vector in so many asks for its best matches, and for its nearest neighbours.
SEARCH_EVERY, NEIGHBOURS_EVERY = 100, 50
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def held_out(doc_id: Column) -> Column:
    """True for the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each hundredth vector's ten rows of highest inner product, on 1/1024 steps."""
    vectors = (table(spark, folder, "embeddings").filter(blocks.usable(F.col("embedding")))
               .select(F.col("vec_id").alias("id"), F.transform(
                   "embedding", lambda x: F.floor(1024 * x.cast("double")).cast("long")).alias("vector")))
    found = topk.exact_top_k(vectors.filter(F.col("id") % SEARCH_EVERY == 0), vectors, k=10)
    return found.withColumnRenamed("id", "vec_id")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each fiftieth vector's five nearest rows by cosine."""
    zero = ~F.exists("embedding", lambda x: x != 0)
    vectors = (table(spark, folder, "embeddings")
               .filter(blocks.usable(F.col("embedding")) & ~zero)
               .select(F.col("vec_id").alias("id"),
                       F.col("embedding").cast("array<double>").alias("vector")))
    found = neighbours.nearest(vectors.filter(F.col("id") % NEIGHBOURS_EVERY == 0), vectors, k=5)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mixture of all sources takes of every document."""
    return mixing.mix(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from models of the documents that are not held out."""
    documents = table(spark, folder, "documents")
    models = language.learn(documents.filter(~held_out(F.col("doc_id"))))
    found = language.identify(documents, models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        "score", "bits", "rejected")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens: how many, and digests of the ids and of what they decode to."""
    return bpe.encoded(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"],
                       with_ids=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat anywhere."""
    found = repeats.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or grants."""
    return licences.scanned(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model of the labelled ones that are not held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn(documents, labels.filter(~held_out(F.col("doc_id"))))
    return toxicity.scored(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extracted(table(spark, folder, "pages"))


def earlier_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word windows that an earlier one has."""
    found = word_windows.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def collapsed_runs(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs: how many, the one of most periods, and digests.

    runs_sha256 covers all runs, collapsed_sha256 the text that keeps one period of each.
    """
    found = periodic.collapsed(documents)
    most = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("periods"), (-run["start"]).alias("start"),
        (-run["period"]).alias("period"), run["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return (found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"),
        "most.length", (-F.col("most.period")).alias("period"),
        F.floor(1000 * F.col("most.length") / -F.col("most.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
