"""Predefined jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that can be expressed in plain SQL have a DuckDB reference query defined alongside them as
``<JOB>_SQL``, and the tests compare the two results.
"""
