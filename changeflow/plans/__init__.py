"""Predefined queries for a top-up shop's users, recharges and providers.

Each query takes `(spark, data_dir)`, where `data_dir` contains the shop's tables as `NAME.parquet`, and
returns a DataFrame. Queries that write a table return the written rows, and persist them if given a
`target` directory. Queries named `_stream` or `_resume` replay the retained logs through a streaming job in
temporary storage, restarting it for each delivery; to consume live logs, run that job on them directly.

Each area also has reference SQL that independently defines the expected results of its queries.
"""
