"""Job entry points, callable from Python or the command line.

Every job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs that
write tables also take an ``output`` directory, which defaults to a new one under the shared scratch directory.
Streaming jobs also take a ``checkpoint``, and stop after processing the available input unless ``live`` is set.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
