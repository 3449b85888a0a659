"""cdclens: Spark jobs for database change logs.

The library reads message-log envelopes (topic, partition, offset, timestamp,
key, value) from Kafka or from Parquet exports, decodes protobuf and JSON
change messages, keeps daily, hourly and running message counters, maintains a
salted-key order relation index, and extracts filtered records for
reconciliation.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so the same code serves batch and streaming
input and Catalyst plans the work.

Layout:

- ``cdclens.sources``    log envelope readers and start-position scans
- ``cdclens.functions``  column expressions (local time labels, keys, text)
- ``cdclens.operators``  decoding, counting, relation and range operators
- ``cdclens.sinks``      cell stores, topic, text and bulk-document writers
- ``cdclens.plans``      batch jobs over a folder of tables
- ``cdclens.streaming``  checkpointed Structured Streaming jobs
"""

__version__ = "0.1.0"
