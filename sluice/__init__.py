"""sluice: validate, normalise and route change-event messages with Spark.

The library reads keyed broker records (from Kafka or from folders of records
with the broker schema), decodes nested JSON change events strictly or
leniently, publishes valid records as canonical JSON and dead-letters the rest
with a reason.  It also answers operational questions over the same logs:
facility state, failure trends, skew, lateness and replay windows.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so the same code runs in batch and in Structured Streaming.
"""

__all__ = ["schemas"]
