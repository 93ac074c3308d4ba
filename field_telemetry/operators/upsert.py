"""Keyed insert-or-update of a batch into a table, as a pure function of two frames.

Semantics of the trusted and forecast upserts:

* a key only in the table stays exactly as it is; nothing is deleted;
* a key in both takes every replaced column from the batch, NULL included
  (the choice is made by a row-presence marker, never by ``coalesce``), keeps
  the columns outside the update list, and gets the run's audit timestamp,
  even when no value changed;
* a key only in the batch is inserted with the given defaults.

The batch must hold each key once. The plan is one full outer join on the
key, which shuffles both sides on the key; keys are unique on both sides, so
no join partition can be skewed by a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from field_telemetry.functions.timeparse import wall_clock

_NEW = "_new_"


def _join(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    t = target.withColumn("_in_target", F.lit(True))
    b = batch.select(*keys, *[F.col(c).alias(_NEW + c) for c in batch.columns if c not in keys],
                     F.lit(True).alias("_in_batch"))
    return t.join(b, keys, "full_outer")


def keyed_upsert(target: DataFrame, batch: DataFrame, keys: list[str], replaced: list[str],
                 audit_column: str, run_ts, inserted: dict[str, Column]) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``.

    ``inserted`` gives, for each target column outside ``keys``, ``replaced``
    and ``audit_column``, its value on a new row; those expressions may use
    the key columns.
    """
    j = _join(target, batch, keys)
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    in_b = F.coalesce(F.col("_in_batch"), F.lit(False))
    ts = wall_clock(run_ts)
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in keys:
            expr = F.col(c)
        elif c in replaced:
            expr = F.when(in_b, F.col(_NEW + c)).otherwise(F.col(c))
        elif c == audit_column:
            expr = F.when(in_b, ts).otherwise(F.col(c))
        else:
            expr = F.when(in_t, F.col(c)).otherwise(inserted[c])
        out.append(expr.cast(f.dataType).alias(c))
    return j.select(*out)


def merge_actions(target_keys: DataFrame, batch_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Count keys the upsert inserts, updates and leaves untouched (all three rows, zeros included)."""
    t = target_keys.select(*keys).withColumn("_in_target", F.lit(True))
    b = batch_keys.select(*keys).withColumn("_in_batch", F.lit(True))
    j = t.join(b, keys, "full_outer")
    in_t = F.col("_in_target").isNotNull()
    in_b = F.col("_in_batch").isNotNull()
    counts = j.agg(F.count_if(in_b & ~in_t).alias("inserted"),
                   F.count_if(in_b & in_t).alias("updated"),
                   F.count_if(in_t & ~in_b).alias("untouched"))
    return counts.unpivot([], ["inserted", "updated", "untouched"], "action", "rows")
