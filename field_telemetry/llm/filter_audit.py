"""How text filters overlap: what each removes, in every order in which they can be applied."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from field_telemetry.llm.tables import join_groups, staged, table

# A: too few words, B: words repeat too much, C: too many capitals, D: holds a symbol, E: copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5  # the last two in percent
SYMBOLS = b"#$%&*|"

# Classes of bytes. INNER bytes continue a character of several bytes.
SPACE, LETTER, CAPITAL, SYMBOL, INNER = range(5)
CLASS = np.full(256, LETTER, "u1")
CLASS[[0x20, *range(0x09, 0x0E)]] = SPACE
CLASS[ord("A"):ord("Z") + 1] = CAPITAL
CLASS[list(SYMBOLS)] = SYMBOL
CLASS[0x80:0xC0] = INNER

# The transducer has two states, GAP and WORD. NEXT is the state behind a byte of each class, whatever came
# before it; WRITES is what a byte puts out, by the state before it and its class.
GAP, WORD = 0, 1
NEXT = np.array([GAP, WORD, WORD, WORD, WORD], "u1")
BEGINS, ENDS, IS_CAPITAL, IS_SYMBOL, IS_INNER = 1, 2, 4, 8, 16
WRITES = np.array([[0, BEGINS, BEGINS | IS_CAPITAL, BEGINS | IS_SYMBOL, BEGINS | IS_INNER],
                   [ENDS, 0, IS_CAPITAL, IS_SYMBOL, IS_INNER]], "u1")


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Words, different words, capitals, code points and symbols of each UTF-8 text.

    One pass of the transducer over all bytes finds everything at once. The
    words it marks go into a hash table, which compares their bytes.
    """
    data = b"\n".join([*texts, b""])
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    kinds = CLASS[np.frombuffer(data, "u1")]
    states = np.concatenate([[GAP], NEXT[kinds[:-1]]]) if len(data) else np.zeros(0, "u1")
    written = WRITES[states, kinds]
    places = {what: np.flatnonzero(written & what) for what in (BEGINS, ENDS, IS_CAPITAL, IS_SYMBOL, IS_INNER)}
    at = {what: np.searchsorted(found, starts) for what, found in places.items()}
    begins, ends, cuts = places[BEGINS].tolist(), places[ENDS].tolist(), at[BEGINS].tolist()
    distinct = [len({data[a:b] for a, b in zip(begins[i:j], ends[i:j])}) for i, j in zip(cuts, cuts[1:])]
    return {"words": np.diff(at[BEGINS]), "distinct": np.array(distinct, int), "capitals": np.diff(at[IS_CAPITAL]),
            "points": np.diff(starts) - 1 - np.diff(at[IS_INNER]), "symbols": np.diff(at[IS_SYMBOL])}


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters that each text fails by itself, as bits, and a digest that tells texts apart."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            some = batch.slice(at, 500)
            texts = [(t or "").encode() for t in some.column(2).to_pylist()]
            m = measure(texts)
            fails = ((m["words"] < LEAST_WORDS) * 1 + (100 * m["distinct"] < LEAST_DISTINCT * m["words"]) * 2
                     + (100 * m["capitals"] > MOST_CAPITALS * m["points"]) * 4 + (m["symbols"] > 0) * 8)
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(1), pa.array(fails, pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], names=["doc_id", "part", "fails", "digest"])


def failed_filters(documents: DataFrame, group: str = "source") -> DataFrame:
    """``doc_id``, ``part`` (the group, null: empty) and ``fails``, the failed filters as bits, A being 1.

    Null texts are empty. A text is a copy when a row with a smaller
    ``doc_id`` has the same one; null ids are neither smaller nor larger.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    part = F.coalesce(F.col(group).cast("string"), F.lit("")).alias("part")
    judged = staged(documents.select("doc_id", part, "text").mapInArrow(
        _judge, f"doc_id {id_type}, part string, fails int, digest binary"), "filter-verdicts")
    # Copies are merged before they are sent, so a text that fills most of the table meets in one small row per task.
    firsts = (judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
              .filter("rows > 1").drop("rows"))
    copy = F.when(F.col("first_id") < F.col("doc_id"), 16).otherwise(0)
    return join_groups(judged, firsts, ["digest"]).select("doc_id", "part", (F.col("fails") + copy).alias("fails"))


def _steps() -> list[tuple]:
    """For each order of the filters, each step and each set of failed filters, what becomes of such documents."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        for step, own in enumerate(order):
            before = sum(1 << f for f in order[:step])
            for fails in range(1 << len(FILTERS)):
                fails_own, gone = bool(fails >> own & 1), bool(fails & before)
                rows.append(("".join(FILTERS[f] for f in order), step + 1, fails, int(not gone and not fails_own),
                             int(fails_own and not gone), int(fails_own and gone), int(fails == 1 << own)))
    return rows


def audit_filters(documents: DataFrame, labels: DataFrame, group: str = "source") -> DataFrame:
    """What every filter does at every step of all 120 orders, for each group of documents.

    Returns per ``part``, ``filter_order`` and ``step`` the documents ``kept``
    after it, ``removed`` by it, ``redundant`` (failing it, but gone before),
    ``unique_fails`` (failing no other), ``good_lost`` and ``toxic_lost``
    (removed ones that ``labels`` call good or toxic), and ``shapley``, what the
    step's filter removes in all orders together. No documents give no rows;
    documents without labels are neither good nor toxic.
    """
    spark = documents.sparkSession
    named = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    # A document's fate depends only on the filters it fails: at most 32 rows for each part.
    counts = failed_filters(documents, group).join(named, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    steps = spark.createDataFrame(_steps(), "filter_order string, step int, fails int, stays int, goes int, late int, alone int")
    total = lambda flag, of, name: F.sum(F.col(flag) * F.col(of)).cast("long").alias(name)
    audited = counts.join(F.broadcast(steps), "fails").groupBy("part", "filter_order", "step").agg(
        total("stays", "documents", "kept"), total("goes", "documents", "removed"), total("late", "documents", "redundant"),
        total("alone", "documents", "unique_fails"), total("goes", "good", "good_lost"), total("goes", "toxic", "toxic_lost"))
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return audited.withColumn("shapley", F.sum("removed").over(same_filter))


def source_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all documents, by source."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
