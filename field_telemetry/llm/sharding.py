"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry.llm.tables import cell_count, rank_by_cells, staged, table


def interleaved_shards(rows: DataFrame, stratum: str, n_shards: int, seed: int = 17) -> DataFrame:
    """Adds ``shard`` and ``slot``: every shard matches the mixture of strata.

    Rows are shuffled by a seeded hash and ranked within their stratum. The
    fractional rank (rank over stratum size) spreads each stratum evenly over
    0..1, so sorting by it interleaves the strata in proportion, and cutting
    the sorted rows into ``n_shards`` runs gives shards whose row counts
    differ by one at most. Slots count a shard's rows from 0.

    A null stratum is a stratum of its own. Equal rows take neighbouring
    places. Fewer rows than shards leave some shards empty; no rows give no
    rows. Input columns named ``shard`` or ``slot`` are replaced. Pass narrow
    rows (keys, not texts): all columns are shuffled and staged.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    drawn = staged(rows.select(*own, F.xxhash64(F.lit(seed), *own).alias("_draw")), "shard-rows")
    cells = cell_count(drawn.count())
    bits = cells.bit_length() - 1
    order = [F.col("_draw"), *map(F.col, own)]
    group = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit(""))
    ranked = rank_by_cells(drawn, group, F.shiftrightunsigned("_draw", 64 - bits), order, "_rank", "_size")
    spread = ranked.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_size"))
    placed = rank_by_cells(spread, F.lit(0), F.floor(F.col("_share") * cells), [F.col("_share"), *order],
                           "_place", "_rows")
    shard = F.expr(f"_place * {n_shards}L div _rows")
    first = F.expr(f"(shard * _rows + {n_shards - 1}L) div {n_shards}L")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first)
            .select(*own, F.col("shard").cast("int").alias("shard"), "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts and equal source mixture.

    ``size`` is the UTF-8 length of the text (null: none) plus 8,
    ``text_crc32`` the checksum of those bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleaved_shards(documents, "source", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
