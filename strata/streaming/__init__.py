"""Structured Streaming jobs: each micro-batch is folded into stored tables idempotently.

Progress lives in the stream's checkpoint; the stored tables are updated with the
same bucket-level, replay-safe merges as the batch jobs, so a micro-batch that is run
again after a failure changes nothing.
"""
