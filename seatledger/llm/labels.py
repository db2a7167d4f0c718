"""Deterministic train/test split for labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Flag the 20% holdout set: ids whose decimal string has a CRC-32 divisible by five."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id`` and ``label`` row per document outside the holdout set.

    Rows with a null id or a label other than 0 or 1 are dropped. Conflicting labels resolve to 1.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    train_labels = typed_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out()
    )
    return train_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
