"""Bounded samples of labelled documents for fitting small models on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``size`` documents outside the held-out fifth, in a fixed order."""
    chosen = (
        labels.filter(~held_out(F.col("doc_id")) & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.iloc[np.argsort([hash((int(i), 7)) for i in rows.doc_id], kind="stable")]
    return rows.text.fillna("").tolist(), rows.label.to_numpy(np.float32)
