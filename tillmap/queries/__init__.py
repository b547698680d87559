"""Predefined queries over a directory of input tables, each a function of (spark, data_dir).

A query reads its tables, runs a job from `tillmap.plans` or `tillmap.streaming` and returns
monetary amounts as doubles. Queries that write files take an `output_dir`, which defaults to the
session's working directory.
"""
