"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that also write output accept an ``output_dir``, which defaults to a new directory under the
cluster's checkpoint directory. Each job module has a matching ``*_sql`` module with a DuckDB SQL
reference implementation that the tests compare against.
"""
