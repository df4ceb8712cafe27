"""Structured Streaming jobs that incrementally update stored tables as files arrive.

HR data can arrive months late and must still be counted, which rules out watermarks. State that
would otherwise grow without bound is kept in append-only Parquet tables rather than in Spark's
state store. Rerun a job with the same `target` to resume it.
"""
