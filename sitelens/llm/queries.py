"""The operators of this package over whole tables, as ``(spark, base_dir) -> DataFrame``.

Labelled rows are split by a checksum of their id, so that predictions can be held against
labels that no model has seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import byte_tokens, dialogues, fingerprints, language, near_duplicates, packing, personal_data
from sitelens.llm import quality, ranked_search, sharding, toxicity, urls
from sitelens.sources.tables import read_table

URL_RULES = """
    select * from values
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    as rules(host, path, verdict)"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out(key: Column, parts: int, part: int) -> Column:
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and the verdict of the compression bands on every document."""
    return quality.quality_measures(read_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores; labels of every fourth checksum are held out."""
    documents, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    index = toxicity.fit_toxicity(documents, labels.where(~_held_out(F.col("doc_id"), 4, 2)))
    return toxicity.score_toxicity(documents, index).select(
        "doc_id", _held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", "predicted", "evidence")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the byte-level BPE ids of every document, and of the bytes they decode to."""
    return byte_tokens.token_digests(read_table(spark, base_dir, "documents"),
                                     tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the URL rules let each page pass."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return urls.filter_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"),
                                  packing.read_tokenizer(tokenizer_file("word_bpe_49k.json")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; labels of every third checksum are held out."""
    documents, held_out = read_table(spark, base_dir, "documents"), _held_out(F.col("doc_id"), 3, 1)
    model = language.fit_languages(documents.where(~held_out))
    return language.predict_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are."""
    return fingerprints.compare_with_edited(read_table(spark, base_dir, "documents"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def conversation_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as each of its participants sees it."""
    return dialogues.rotate_perspectives(read_table(spark, base_dir, "conversations"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", *[_count(kind) for kind in personal_data.PATTERNS],
                        F.sha2(personal_data.span_list(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and place of every document, with equally many documents in each of 16 shards."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sized, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
