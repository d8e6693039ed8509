"""terrapulse: Spark jobs for regional education, conflict and risk analytics.

The library cleans and combines household-survey indicators, national education
time series, geolocated conflict events, sub-national risk scores and region
outlines, and answers parameterised questions about them. Every job is a
DataFrame-in, DataFrame-out function, so Catalyst plans, prunes and pushes down
the whole chain.

Layout:

* ``sources``   -- readers with declared schemas, file parsers, Parquet sinks
* ``functions`` -- Column expressions (text keys, day-first dates, rounding, WKT)
* ``operators`` -- DataFrame building blocks (non-zero means, ties-aware top-n,
  latest version per key, pivots, spatial matching)
* ``plans``     -- the named queries and preparation jobs
* ``streaming`` -- Structured Streaming ingestion and incremental aggregates
"""

__version__ = "0.1.0"
