"""Source jobs (one module per site family) and cross-source reports.

Each job has a pure function over DataFrames that returns its result frames
(records, rejects and new state) and a ``(spark, tables_dir)`` entry point
that reads the tables and returns the main result.
"""
