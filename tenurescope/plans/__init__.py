"""Batch jobs and reports.

Each takes a Spark session and a warehouse folder, and returns a DataFrame. Jobs that write output
also take a `target` folder; if it is omitted, they write to a new folder under
`spark.checkpoint.dir` and leave the warehouse unchanged. The `sql` folder next to each job
contains a reference SQL query that the tests compare its output against.
"""
