"""Structured Streaming jobs over landed board responses.

Responses land as Parquet files in a folder, in landing order.  Every job
reads that folder with the file stream source, drops repeated landings of a
response id with Spark's stateful de-duplication, and keeps its own progress
in a commit log keyed by micro-batch id, so a re-executed batch is skipped
and a restart neither repeats nor loses a response.
"""
