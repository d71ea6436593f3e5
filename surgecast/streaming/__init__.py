"""Structured Streaming versions of ingestion and cell aggregation.

All streams are restartable from a checkpoint. Sinks are keyed by micro-batch id
(each batch writes its own folder with overwrite), so a replayed micro-batch
rewrites the same folder instead of adding rows twice.
"""
