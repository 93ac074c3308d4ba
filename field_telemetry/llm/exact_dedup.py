"""Exact duplicates by an extendible-hash index on shared files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry.llm.tables import drop_rows, join_groups, row_key, staged, table

# A directory of this depth has 65,536 slots, which bounds what the driver holds.
MAX_DEPTH = 16
# Bytes of different texts that a task merges copies among at once.
TASK_BYTES = 64_000_000


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lowered = pc.ascii_lower(pc.fill_null(batch.column(1), "")).cast(pa.binary())
        keys, digests = [], []
        for value in lowered:
            data = value.as_buffer()
            keys.append(xxhash.xxh3_64_intdigest(data) - 2**63)
            digests.append(hashlib.sha256(data).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(keys, pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "row_key", "hash_key", "text_sha256"])


def _merge(bucket_of: np.ndarray):
    """Each different text of a task with its bucket, how many rows have it, and the largest ``doc_id`` of them.

    Copies meet in the task that reads them, so a text that fills most of the
    table is sent on a few times by each task. What a task remembers is bounded.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, size = {}, 0

        def flush(id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            texts = list(known)
            for at in range(0, len(texts), 500):
                some = texts[at:at + 500]
                keys = np.array([xxhash.xxh3_64_intdigest(t) - 2**63 for t in some], "i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket_of[(keys.view("u8") >> np.uint64(64 - MAX_DEPTH)).astype(int)], pa.int32()), pa.array(keys),
                     pa.array(some, pa.binary()), pa.array([known[t][0] for t in some], id_type),
                     pa.array([known[t][1] for t in some], pa.int64())], names=["bucket", "hash_key", "folded", "keep_id", "group_size"])
            known.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                lowered = pc.ascii_lower(pc.fill_null(some.column(1), "")).cast(pa.binary())
                for text, doc in zip(lowered.to_pylist(), some.column(0).to_pylist()):
                    largest, rows = known.get(text, (None, 0))
                    size += 0 if rows else len(text)
                    known[text] = (doc if largest is None or doc is not None and doc > largest else largest), rows + 1
                if size > TASK_BYTES:
                    yield from flush(batch.column(0).type)
                    size = 0
        if known:
            yield from flush(batch.column(0).type)
    return read


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index entries of buckets sorted by hash. Texts that share a hash are chained and compared byte by byte."""
    names = ["bucket", "hash_key", "text_sha256", "keep_id", "group_size"]
    spot, chain, done = None, {}, []

    def entries(id_type: pa.DataType) -> pa.RecordBatch:
        full = [(*at, hashlib.sha256(text).hexdigest(), doc, n) for at, text, doc, n in done if n > 1]
        done.clear()
        kinds = [pa.int32(), pa.int64(), pa.string(), id_type, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in full], kind) for i, kind in enumerate(kinds)], names=names)

    for batch in batches:
        id_type = batch.column(3).type
        for at in range(0, batch.num_rows, 500):
            for bucket, key, text, doc, n in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                if (bucket, key) != spot:
                    done += [(spot, t, *entry) for t, entry in chain.items()]
                    spot, chain = (bucket, key), {}
                largest, rows = chain.get(text, (None, 0))
                chain[text] = (doc if largest is None or doc is not None and doc > largest else largest), rows + n
            yield entries(id_type)
    if chain:
        done += [(spot, t, *entry) for t, entry in chain.items()]
        yield entries(id_type)


def bucket_directory(counts: dict[int, int], capacity: int, depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """The buckets, as (first slot, local depth), of an extendible-hash directory.

    ``counts`` has the number of keys in each slot of the deepest directory.
    Starting from one bucket, every bucket with more than ``capacity`` keys
    is split by one more bit of the hash, which doubles the directory when
    the bucket was as deep as it. A bucket at full depth stays as it is.
    """
    sums = {depth: counts}
    for d in range(depth - 1, -1, -1):
        sums[d] = {}
        for slot, n in sums[d + 1].items():
            sums[d][slot >> 1] = sums[d].get(slot >> 1, 0) + n
    buckets, split = [], [(0, 0)]
    while split:
        prefix, d = split.pop()
        if d < depth and sums[d].get(prefix, 0) > capacity:
            split += [(2 * prefix, d + 1), (2 * prefix + 1, d + 1)]
        else:
            buckets.append((prefix << (depth - d), d))
    return sorted(buckets)


def slot() -> Column:
    """The directory slot of a hash: its first bits."""
    return F.shiftrightunsigned("hash_key", 64 - MAX_DEPTH).cast("int").alias("slot")


def build_index(documents: DataFrame, entries: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """The directory, with the ``bucket`` of every ``slot``, and the index: an entry for each text of several rows.

    An entry has ``bucket``, ``hash_key``, ``text_sha256``, ``keep_id`` and ``group_size``.
    """
    counts = {r["slot"]: r["n"] for r in entries.groupBy(slot()).agg(F.count("*").alias("n")).collect()}
    bucket_of = np.zeros(1 << MAX_DEPTH, "i4")
    for first, depth in bucket_directory(counts, capacity):
        bucket_of[first:first + (1 << (MAX_DEPTH - depth))] = first
    directory = documents.sparkSession.createDataFrame(list(enumerate(bucket_of.tolist())), "slot int, bucket int")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    owned = (documents.select("doc_id", "text")
             .mapInArrow(_merge(bucket_of), f"bucket int, hash_key long, folded binary, keep_id {id_type}, group_size long")
             .repartition("bucket").sortWithinPartitions("bucket", "hash_key"))
    return directory, staged(owned.mapInArrow(
        _chain, f"bucket int, hash_key long, text_sha256 string, keep_id {id_type}, group_size long"), "dedup-index")


def exact_groups(documents: DataFrame, capacity: int = 5_000) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when identical after lower-casing A-Z only; null counts
    as empty. Of a group, the row with the largest ``doc_id`` stays. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
    lower-cased text) and ``row_key``.

    The directory of an extendible-hash index splits buckets of more than
    ``capacity`` rows by doubling; it names the bucket of every range of
    hashes. Texts are merged where they are read and sent to the task that owns
    their bucket, which chains texts of one hash, tells them apart by their
    bytes and writes the bucket's entries to shared files. Documents are then
    looked up in their bucket. One that is not there has no copies.

    A null ``doc_id`` ranks below all others; rows that repeat a ``doc_id``
    and its text all count and share one verdict. Other columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    entries = staged(documents.select("doc_id", "text", row_key()).mapInArrow(
        _entries, f"doc_id {id_type}, row_key long, hash_key long, text_sha256 string"), "dedup-entries")
    directory, index = build_index(documents, entries, capacity)
    bucketed = entries.withColumn("slot", slot()).join(F.broadcast(directory), "slot").drop("slot")
    found = join_groups(bucketed, index, ["bucket", "hash_key", "text_sha256"])
    alone = F.col("group_size").isNull()
    return (found.withColumn("keep_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256", "row_key"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: which row of each group stays."""
    return exact_groups(table(spark, folder, "documents")).drop("row_key")


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every group of equal texts, the one with the largest ``doc_id``.

    Of rows that repeat this ``doc_id`` and its text, one stays.
    """
    return drop_rows(documents, staged(exact_groups(documents), "dedup-verdicts"))
