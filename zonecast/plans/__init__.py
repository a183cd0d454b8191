"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` plus keyword parameters,
reads the input tables of ``data_dir`` and returns a DataFrame of its result."""
