"""A word index of the articles, and ranked answers from it.

The index holds one row per article and word, sorted by word, so that a search reads only the row groups of
its own words. A word that nearly every article holds is spread over several files. Scores follow BM25.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.titles import title_key

WORD = r"[\p{L}\p{M}\p{N}]+"
SATURATION = 1.2
LENGTH_SHARE = 0.75


def text_words(text: Column) -> Column:
    """The runs of letters, marks and numbers, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def write_word_index(articles: DataFrame, path: str) -> None:
    """Write ``words`` (word, title, hits, length) and ``totals`` (articles, length) to a new folder.

    Rows whose titles agree in lower case without spaces are one article, under its smallest title. Its text
    is that title and each of its different bodies. Rows without a title are left out.
    """
    rows = articles.where(F.col("title") != "").select(title_key(F.col("title")).alias("key"), "title", "body")
    titles = rows.groupBy("key").agg(F.min("title").alias("title"))
    texts = rows.select("key", F.col("body").alias("text")).distinct().unionByName(
        titles.select("key", F.col("title").alias("text")))
    hits = (texts.select("key", F.explode(text_words(F.col("text"))).alias("word"))
            .groupBy("key", "word").agg(F.count("*").alias("hits"))
            .withColumn("length", F.sum("hits").over(Window.partitionBy("key"))))
    (hits.join(titles, "key").select("word", "title", "hits", "length").repartitionByRange("word", "title")
     .sortWithinPartitions("word", "title").write.mode("errorifexists").parquet(f"{path}/words"))
    written = articles.sparkSession.read.parquet(f"{path}/words")
    (titles.agg(F.count("*").alias("articles")).join(written.agg(F.sum("hits").alias("length")), F.lit(True))
     .write.mode("errorifexists").parquet(f"{path}/totals"))


def search_articles(spark: SparkSession, path: str, phrases: Iterable[str], k: int = 10) -> DataFrame:
    """``(phrase, rank, title, score)``: the ``k`` best articles of the index for each phrase, equal scores by title.

    An article needs only one word of the phrase. A phrase without a known word has no rows.
    """
    asked = spark.createDataFrame([(p,) for p in sorted(set(phrases))], "phrase string").select(
        "phrase", F.explode(F.array_distinct(text_words(F.col("phrase")))).alias("word"))
    words = [row["word"] for row in asked.select("word").distinct().collect()]
    totals = spark.read.parquet(f"{path}/totals").first()
    number, mean = totals["articles"], (totals["length"] or 0) / max(1, totals["articles"])
    found = spark.read.parquet(f"{path}/words").where(F.col("word").isin(words))
    holding = found.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (number - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(float(mean)))
    weight = rarity * F.col("hits") * (SATURATION + 1) / (F.col("hits") + damping)
    # Phrases, and with them their words, are few: both sides of this join are parameters.
    terms = F.broadcast(asked.join(holding, "word"))
    scores = found.join(terms, "word").groupBy("phrase", "title").agg(F.round(F.sum(weight), 6).alias("score"))
    order = Window.partitionBy("phrase").orderBy(F.desc("score"), "title")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("phrase", "rank", "title", "score"))
