"""zonecast: hourly taxi-zone demand forecasting and forecast monitoring on Spark.

The package turns raw trip tables (or streams of daily trip drops) into dense
per-zone hourly demand, builds leakage-free features, freezes fingerprinted
training snapshots, trains a distributed Poisson boosted-tree model against a
seasonal-naive baseline, scores request tables from point-in-time history and
monitors logged predictions against late-arriving actuals.

Layout:

* ``functions``  column expressions (time, parsing, paths, fingerprints)
* ``sources``    table schemas, readers and writers (Parquet, CSV, JSON)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read tables by path and compose operators
* ``streaming``  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
