"""Continuous ingestion with Structured Streaming.

Every stream reads landed files with ``readStream`` and processes each
micro-batch in ``foreachBatch``. A batch writes its output to its own folder
(``batch_<id>``) with overwrite, so a batch replayed after a failure
rewrites the same folder: output is exactly-once without a transactional
sink. Results are read by reducing over all batch folders with the same
operators the batch jobs use; the reductions (latest row, last point,
counts) are associative, so arrival order and batching do not matter.
"""
