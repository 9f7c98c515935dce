"""terroir: soil-sensor and weather analytics on Apache Spark.

Readings from field probes are joined to daily weather, turned into agronomy
metrics (moisture, salinity, deficit, growing degree days, water stress,
depletion, per-instant aggregates), stored in a date-partitioned table and
served as lookups, alerts, daily dashboards and per-site forecasts.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so it runs on batch and (where stateless) streaming
input alike and is planned by Catalyst.

Layout:

* ``terroir.functions`` -- column expressions (parsing, metrics, units).
* ``terroir.sources``   -- readers, sinks and stored tables.
* ``terroir.operators`` -- transformations over DataFrames.
* ``terroir.streaming`` -- Structured Streaming jobs.
* ``terroir.plans``     -- end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
