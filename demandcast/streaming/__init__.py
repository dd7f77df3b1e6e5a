"""Structured Streaming versions of the ingest and counting jobs.

Every streaming job keeps a checkpoint folder, so a stopped query restarts
where it left off. Aggregates run in update mode and each micro-batch's
changed rows are written once per batch id (a repeated batch writes nothing),
so the current table is the latest row of every key.
"""
