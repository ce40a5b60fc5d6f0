"""Batch jobs, grouped by subject area.

Each module has two kinds of function. A *plan* transforms DataFrames into a DataFrame and works on
quotes from any source. A *job* takes a SparkSession and a path, reads its input, applies the plan
and writes any output. Jobs are the command-line entry points.
"""
