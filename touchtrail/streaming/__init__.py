"""Structured Streaming jobs that keep tables correct despite late, duplicate and restated rows.

Device clocks run hours ahead and backlogs arrive ten days late, so any event-time watermark would drop
valid rows. The jobs keep their state in tables instead: each micro-batch is aggregated as a regular batch, rewrites
only the affected partitions and buckets, and expires state with the retention window. Only `carts`, which
must emit final results early, uses a watermark, and derives it from load times.
"""
