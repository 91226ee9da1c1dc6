"""Structured Streaming versions of the landing jobs.

Landing lines arrive as parquet files in a folder.  Each job keeps its offsets and
operator state under a checkpoint folder and commits its outputs either to a file sink
(exactly-once through the sink's own log) or, from ``foreachBatch``, to a
``TableStore`` version tagged with the batch id, so a batch replayed after a restart is
recognised and skipped.
"""
