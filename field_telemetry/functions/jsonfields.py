"""Schema-on-read access to retained JSON payloads through variants.

A variant keeps the difference between an absent key (SQL NULL) and a JSON
``null`` (a variant null), which typed JSON readers lose, and it keeps
written decimals exact, so rounding a ``14.615`` reads the digits as sent.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

NUMBER_TYPE = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


@contextmanager
def repeated_keys_allowed(spark: SparkSession):
    """Build plans in which JSON objects may repeat a key, the last one counting.

    The setting is taken when a plan is analysed, so DataFrames created
    inside the block keep it after the block ends.
    """
    old = spark.conf.get(_DUPLICATE_KEYS, None)
    spark.conf.set(_DUPLICATE_KEYS, "true")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_DUPLICATE_KEYS)
        else:
            spark.conf.set(_DUPLICATE_KEYS, old)


def parse_json(text: Column) -> Column:
    """Variant of JSON text, NULL when the text is not exactly one valid JSON value.

    The parser stops after the first value, so text behind it would pass. So
    it is given an array of the text and the text's own digest: only if the
    text is one value does the digest come second.
    """
    digest = F.md5(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == digest, F.try_variant_get(both, "$[0]", "variant"))


def node(v: Column, path: str) -> Column:
    """The variant at a JSON path: SQL NULL if absent, a variant null if ``null``."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type name of a scalar variant (``NULL`` for JSON null, NULL when absent)."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(NUMBER_TYPE), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def number_or_null(v: Column, type_: str = "double") -> Column:
    """The value if the variant holds a number, else NULL."""
    return F.when(is_number(v), F.try_variant_get(v, "$", type_))


def string_or_null(v: Column) -> Column:
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def object_keys(v: Column) -> Column:
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
