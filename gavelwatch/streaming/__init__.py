"""Structured Streaming jobs that incrementally update stored tables as bids arrive.

Bids can be arbitrarily late and must not be dropped, so there is no watermark and state is never evicted. State is kept
in Spark's RocksDB state store, so a micro-batch only looks up and checkpoints the keys it touches. Each batch commits
its changed rows to the job's output as one version and never reads that output.

By default, a job processes all available input and returns the resulting table. Rerunning it with the same
``output_dir`` resumes from the checkpoint. Set ``every`` to a trigger interval, such as '1 minute', to keep it running.
"""
