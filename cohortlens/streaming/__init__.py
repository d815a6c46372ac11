"""Structured Streaming versions of the running counts, alerts and upserts.

Every job reads a folder (or file) of Parquet report files as a stream, keeps its state in
Spark's state store and its source offsets in a checkpoint under the shared folder, and
publishes its result table from ``foreachBatch``. Restarting a job with the same checkpoint
resumes after the last completed micro-batch; each micro-batch's write is idempotent, so a
batch replayed after a failure writes the same table again rather than counting twice.
"""
