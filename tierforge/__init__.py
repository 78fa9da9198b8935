"""tierforge: bronze → silver → gold analytics jobs on Apache Spark.

The package is a set of plain DataFrame → DataFrame functions:

* ``sources``   – readers for landed files, payload tables, JDBC and the table sinks
  (append, overwrite, partition replace, insert-if-absent, upserts, schema evolution).
* ``functions`` – Column builders: text normalisation, flexible date parsing, JSON paths,
  ladders (bucketize / first match), safe arithmetic.
* ``operators`` – reusable relational steps: latest-per-key, top-k, dense keys, contracts and
  quarantine, profiling, quality checks, dimensions, spatial join, machine learning.
* ``plans``     – the marts: retail, customers, sales landing, markets, exchange rates,
  weather and bike share, each a job of (spark, root) that reads the raw tables under ``root``.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
