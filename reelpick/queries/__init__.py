"""Wrappers that expose each job as a function of (spark, data_dir) returning a DataFrame, for notebooks and tests.

`data_dir` contains the input tables. Each job runs end to end and writes to temporary storage that lasts for the
lifetime of the application. Streaming jobs consume the recorded topic. Where the result can be expressed in SQL, a
constant next to the function holds a simple, brute-force DuckDB reference query. The tests compare the two results.
"""
