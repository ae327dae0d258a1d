"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage before it kept. Its
result is written as Parquet and read again, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.llm import language, near_duplicates, packing, personal_data, quality
from sitelens.llm.queries import tokenizer_file
from sitelens.session import scratch_path
from sitelens.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside the compression bands."""
    return quality.keep_quality(docs)


def language_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are unlike every known language."""
    return language.keep_known_languages(docs, language.fit_languages(docs))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer(tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality", quality_stage),
    ("language", language_stage),
    ("near_duplicates", near_duplicate_stage),
    ("personal_data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; the last result, read from the shared folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
