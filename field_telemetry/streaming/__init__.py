"""Structured Streaming versions of the ingest and refresh jobs.

Each job is a file-source stream whose micro-batches are applied with
``foreachBatch`` by the same batch operators. Progress lives in a
checkpoint folder below the shared work folder, and every batch write is
idempotent (files already loaded are skipped, ids derive from keys, and
partitions are overwritten rather than appended twice), so a restart after
a stop neither loses nor repeats input.
"""
