"""From raw documents to training tokens: the stages of corpus preparation, in order.

Every stage works on all documents that the one before kept.  Its result is written
to the shared folder and read again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aidlens.llm.exact_dedup import drop_copies
from aidlens.llm.mixing import mix_documents
from aidlens.llm.shingle_join import drop_near_copies
from aidlens.llm.tables import corpus_table, stored
from aidlens.llm.toxicity import drop_toxic
from aidlens.llm.word_bpe import with_ids


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_ids(docs.select("doc_id", "source", "text"), path)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return their tokens."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
