"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int, key: str = "doc_id",
                    label: str = "label", text: str = "text") -> DataFrame:
    """``(key, label, text)`` of at most ``per_label`` keys for each label, chosen by a hash of the key.

    Keys are chosen before any text is read. The chosen keys are few by construction, so they
    are sent to the tasks that read the texts.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna().distinct()
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label).drop("n"))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "key").select("key", "label", "text")
