"""Jobs: each reads the input tables from a data folder and runs one analysis.

Every job is a function ``(spark, data_dir) -> DataFrame`` so it can be
scheduled as a unit; the operators it chains live in ``riskframe.operators``.
"""
