"""Readers and writers: stored tables, topic connectors, log replay and
exactly-once file sinks."""
