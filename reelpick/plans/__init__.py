"""Batch jobs.

Each job reads input files from `delivery`, tables from `store` or a saved `model`, writes tables to `out`, and returns
its main table. These arguments are all `Store` objects and may be the same one. Any interrupted job can be rerun.
"""
