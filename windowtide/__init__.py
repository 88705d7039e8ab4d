"""Event-time analytics over keyed machine telemetry, built on PySpark.

The package computes mean CPU and RAM per machine over event-time windows
under three result contracts:

* watermark: a window is emitted once, after ``max(event time) - delay``
  passes its end (Spark's native watermark semantics);
* grace: each source partition keeps its own clock; a row enters the
  windows that are still within the grace period and a window is emitted
  once, when its partition's clock passes ``end + grace``;
* refire: on-time rows yield one result per window and every admitted late
  row yields a revised, cumulative mean.

Sub-packages:

``functions``  column expressions (JSON codecs, exact decimal means, times)
``sources``    table readers, topic options, replay and exactly-once sinks
``operators``  DataFrame -> DataFrame building blocks (windows, partials,
               clocks, lateness, record validation, published results)
``flows``      Structured Streaming jobs for the three contracts
``plans``      named, runnable jobs taking ``(spark, data_dir)``
"""

__all__ = ["functions", "sources", "operators", "flows", "plans"]
