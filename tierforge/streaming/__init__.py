"""Structured Streaming versions of the incremental jobs.

Every query checkpoints its progress, runs with ``availableNow`` (or any trigger) and writes
through ``foreachBatch`` into sinks that are idempotent per batch, so a restart neither loses
nor repeats rows.
"""
