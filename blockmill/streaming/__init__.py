"""Structured Streaming jobs.

Each job takes streaming DataFrames, a destination and `StreamSettings`, and returns the started
query. A job restarted with the same checkpoint resumes where it stopped, and all micro-batch
writes are idempotent.

Backfills deliver rows that are years late, so no job uses a watermark. State is stored in
bucketed tables, and each micro-batch reads only the buckets it needs.
"""
