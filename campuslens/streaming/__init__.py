"""Structured Streaming versions of the activity and ticket feeds.

Each feed is a landing folder: every file named ``<table>*.parquet`` is a
batch of rows, picked up in arrival order.  Results are exactly-once under
restarts: progress and aggregation state live in the checkpoint folder, and
every micro-batch writes its output to its own ``batch_id`` partition with
partition overwrite, so a replayed batch replaces its own output instead of
adding to it.  Readers take the newest version of each key.
"""
