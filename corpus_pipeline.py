"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns the documents
that go on, with the columns of ``documents``; the last returns their tokens.
``run`` applies all stages, and writes and rereads each result in the session's
shared folder, so that a lost executor never sends the work back to the start.

Every stage takes null and empty texts, repeated rows and empty tables, and
passes on columns that it does not know, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, language, mixing, repeats, simhash
from tripmart.llm.queries import held_out
from tripmart.llm.storage import written

#: Bytes of a passage that may not stand twice: fifty words, even if most are short.
PASSAGE_BYTES = 240


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing ``lang`` is filled in.

    Documents without a letter go, and those that no language's model explains.
    """
    models = language.learn(docs.filter(~held_out(F.col("doc_id"))))
    return language.recognised(docs, models)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id.

    If rows repeat that doc_id, one of them stays.
    """
    return simhash.representatives(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that also stand elsewhere; ``n_chars`` follows the text."""
    return repeats.cleaned(docs, PASSAGE_BYTES)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document of the mixture."""
    return bpe.encoded(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_near_duplicates),
    ("repeated-passage removal", no_repeated_passages),
    ("source mixing", mixed_sources),
    ("tokenization", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
