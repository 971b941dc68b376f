"""farebox: trip-record analytics on PySpark.

Ingests monthly trip files, loads them idempotently, cleans and enriches
them into staging, dimension, fact and mart tables, checks their quality,
answers analytical questions, and publishes and sessionizes trips with
Structured Streaming. Every operation is a function over DataFrames, so
Catalyst plans each job as a whole.

Subpackages:

* ``functions`` - Column expressions (codes, keys, canonical text, durations).
* ``sources``   - readers for Parquet, CSV, paged JSON, seeds and JDBC.
* ``operators`` - loading (fingerprints, insert-only merge, backfill),
  writes (partitioned, clustered, n files) and data-quality checks.
* ``plans``     - the trip models, marts and analytical queries.
* ``streaming`` - message publication, decoding, sessions and table sinks.
"""

__version__ = "0.1.0"
