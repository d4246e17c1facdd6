"""Structured Streaming jobs over arriving raw and landed files.

Every job reads a file source with a checkpoint and writes through
``foreachBatch``. Each micro-batch writes only its own ``batch_id`` partition
with dynamic partition overwrite, or performs an idempotent upsert, so a batch
that is replayed after a crash or a restart replaces its earlier output
instead of repeating it. ``trigger(availableNow=True)`` drains what has
arrived and stops; the same code runs continuously with a processing-time
trigger.
"""
