"""Structured Streaming jobs.

``sources``   topic records as a stream: from Kafka, or replayed from files
``sinks``     exactly-once Parquet sinks, topic record envelopes, run helpers
``watermark`` the watermark contract with Spark's native stateful aggregate
``contracts`` grace and refire contracts, a table job per micro-batch
``transactions`` committed records of a raw broker log
``partials``  merging shard partials arriving as a stream
``replay``    replaying an archived log into a checkpointed table
"""
