"""Structured Streaming jobs.

Each job has two entry points. ``start_*`` takes streaming DataFrames and returns the running
queries. ``stream_*`` replays the stored tables through those queries in several micro-batches and
returns the result, which is how a new deployment backfills history. Checkpoints are stored in
``<out_dir>/progress``, so both resume where they stopped when given the same ``out_dir``.

Rows can arrive days late and must not be dropped, so no job sets a watermark. State therefore never
expires. It is stored off-heap in RocksDB, with keys fine-grained enough to avoid skew by account.
"""
