"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

All queries use the default rules. Queries that write output accept an ``output_dir``, which defaults
to a scratch directory that is deleted when the application exits.
"""
