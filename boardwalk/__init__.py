"""boardwalk: job-board ingestion, change tracking and search as Spark jobs.

Layers:

* ``boardwalk.functions`` – Column expressions (text cleaning, payload fields,
  vector math, term analysis).
* ``boardwalk.sources`` – table readers and the parser of landed board responses.
* ``boardwalk.operators`` – DataFrame -> DataFrame operators (normalisation,
  change detection, merges, facets, TF-IDF, dense ranking, audits).
* ``boardwalk.plans`` – end-to-end jobs that read a tables folder and return a
  DataFrame, plus the jobs that write tables.
* ``boardwalk.streaming`` – Structured Streaming jobs over landed responses.
"""

__version__ = "0.1.0"
