"""Batch jobs, implemented as functions over DataFrames and directories."""
