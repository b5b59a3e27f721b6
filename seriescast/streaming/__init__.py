"""Structured Streaming support: exactly-once versioned tables and the clean-series upsert.

A micro-batch writes its results under ``<root>/batch_id=<id>``; a replayed
batch (after a failure or restart from the checkpoint) overwrites exactly that
folder, so every sink is idempotent.  Readers take, per key, the rows of the
newest batch that wrote the key.
"""
