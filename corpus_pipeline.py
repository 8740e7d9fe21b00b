"""From raw documents to token ids: the stages of the training-text pipeline.

Each stage takes ``(spark, docs, folder of the tables)`` and works on all that
the stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import bpe, decontamination, language, secret_scan, simhash
from matchday.llm.common import Scratch
from matchday.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language is rejected."""
    return language.in_known_language(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, root, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets; every document stays."""
    return secret_scan.with_masked_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, packed, beside the document's other columns."""
    return bpe.encode_texts(docs, bpe.read_ranks()).drop("text").withColumn("n_tokens", bpe.id_count(F.col("token_ids")))


STAGES = [
    ("known_language", known_language),
    ("no_near_duplicates", no_near_duplicates),
    ("no_benchmark_text", no_benchmark_text),
    ("no_secrets", no_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole table of documents, each stored before the next begins."""
    scratch, docs = Scratch(spark), read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.store(stage(spark, docs, root), stage.__name__)
    return STAGES[-1][1](spark, docs, root)
