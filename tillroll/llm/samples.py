"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """``(doc_id, label, text)`` of at most ``most`` labelled documents, the same in every run.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; ``usable`` tells which of its rows
    may be learned from.  A document labelled more than once takes its mean label, rounded.
    The chosen ids are few enough to be sent to every task, so ``docs`` is not shuffled.
    """
    known = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.round(F.avg(label)).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
