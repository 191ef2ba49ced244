"""Restartable Structured Streaming jobs.

Each job decodes records in the streaming plan, processes micro-batches with the batch operators and
persists its state in Parquet tables. Unlike a state store partitioned by key, this allows hot keys
to be split across tasks, keeps all rows in the JVM and makes the state queryable.

All jobs take a `checkpoint` directory and a trigger `interval` such as "30 seconds". Without an
interval, a job processes the available data and stops, so a scheduler can run it incrementally.
"""
