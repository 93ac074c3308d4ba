"""From raw documents to packed training sequences, one stage after another.

Every stage takes all rows that the stage before it kept and returns them
with the same columns, except the last, which returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from field_telemetry.llm import exact_dedup, near_dedup, packing, quality, secret_scan
from field_telemetry.llm.tables import staged, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a classifier, learned from the labels, grades as poor or toxic."""
    model = quality.train_grades(table(spark, folder, "documents"), quality.label_grades(table(spark, folder, "labels")))
    return quality.select_documents(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every class of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in texts by a mask; ``n_chars`` follows."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of all documents in sequences of 2,048, one row per piece."""
    return packing.packed_pieces(docs, packing.read_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
