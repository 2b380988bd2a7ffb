"""hashtide: hashtag analytics on tables and streams of social posts, on Spark.

Posts are filtered by keyword, shaped into author-keyed records, framed as
Avro binary messages, and counted per hashtag and event-time window. Every
transform is a ``DataFrame -> DataFrame`` function, so the same code runs in
a batch job and in Structured Streaming.

Subpackages:

* ``functions`` -- column expressions (author default, epoch conversions,
  keyword matching, the message codec, JSON rendering).
* ``sources``   -- explicit-schema readers for statuses, topic archives,
  count messages and keyword tables, as tables or streams.
* ``operators`` -- table transforms and reports built from those columns.
* ``streaming`` -- stateful and sink-side streaming queries.
* ``plans``     -- the end-to-end ingest, count and backfill jobs.
"""

__version__ = "0.1.0"
