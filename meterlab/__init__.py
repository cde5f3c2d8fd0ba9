"""meterlab: hour-ahead load forecasting and forecast monitoring for metered time series, on Spark.

The library turns raw minute readings from household electricity meters into typed readings,
rolls them up to meter-hours with coverage flags, builds leakage-safe lag and rolling features,
splits each meter's history chronologically, produces baseline and boosted-tree forecasts,
keeps a versioned prediction store, and turns forecast errors into metrics, alerts and incident
reports. Every step is a DataFrame transformation that works on one meter or millions.

Layout:

- ``meterlab.sources``: declared-schema readers for the landed tables and delimited text.
- ``meterlab.functions``: column expressions (timestamp parsing, measure coercion, calendar).
- ``meterlab.operators``: DataFrame -> DataFrame transforms, one module per stage.
- ``meterlab.plans``: stored stages and the job entry points that read tables from a folder.
- ``meterlab.streaming``: the same jobs driven by Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
