"""Batch jobs, with one package per domain.

A job is a function of DataFrames and plain parameters. Each package's ``queries`` module exposes
``(spark, data_dir)`` functions that run its jobs on a directory of tables with the retail chain's
defaults. Each adjacent ``.sql`` file defines the result tests expect from the query of that name.
"""
