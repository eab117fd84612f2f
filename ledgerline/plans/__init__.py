"""Jobs of the warehouse: loads, checks, profiles and fraud reports.

Each public job takes ``(spark, data_dir, ...)`` and returns a DataFrame; the
work is done by ``*_frame`` functions that take DataFrames, so jobs compose
and tests can feed rows they build.
"""
