"""The stage of the corpus pipeline that removes repeated passages, on the delivered documents."""

import os
from collections import Counter

import corpus_pipeline

WORDS = 50


def repeated_words(texts, width=WORDS):
    """For each text, how many words lie in a stretch of ``width`` words that also stands elsewhere."""
    split = [(text or "").split() for text in texts]
    seen = Counter(hash(tuple(words[i:i + width])) for words in split for i in range(len(words) - width + 1))
    return [len({k for i in range(len(words) - width + 1) if seen[hash(tuple(words[i:i + width]))] > 1
                 for k in range(i, i + width)}) for words in split]


def test_passages_of_fifty_words_go(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = corpus_pipeline.one_of_near_duplicates(spark, docs, folder)
    before = [row["text"] for row in docs.orderBy("doc_id").collect()]
    cleaned = corpus_pipeline.no_repeated_passages(spark, docs, folder)
    after = [row["text"] for row in cleaned.orderBy("doc_id").collect()]
    repeated = repeated_words(before)
    assert sum(repeated) > 1000
    assert sum(repeated_words(after)) < sum(repeated) / 20
    clean = [text == left for text, left, n in zip(before, after, repeated_words(before, 20)) if not n]
    assert len(clean) > 600 and all(clean)
