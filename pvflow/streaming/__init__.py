"""Structured Streaming versions of ingest, the weather join, upserts and profiles.

Every streaming job reads its feeds with Spark's file stream source and
applies each micro-batch with ``foreachBatch`` into tables that are keyed by
the micro-batch id.  Spark's checkpoint records which input each batch id
covered; writing a batch again replaces exactly that batch's output, so a job
stopped at any point and restarted neither loses nor repeats rows.  Nothing is
dropped as "too late": late rows are joined, merged and counted in their own
interval however late they arrive, because the tables themselves, not a
bounded in-memory state, hold what earlier batches delivered.
"""
