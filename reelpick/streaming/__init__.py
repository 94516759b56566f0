"""Structured Streaming jobs.

Each job takes a streaming DataFrame from `sources.topics.read_topic` and returns a running `StreamingQuery`. It
triggers every two seconds or, with `drain`, processes the available data and stops. Its checkpoint is stored with its
tables in `out`, so restarting with the same `out` resumes the query. Results do not depend on micro-batch boundaries.
"""
