"""Named jobs, one module per domain. Each public job takes ``(spark, base)`` where ``base`` is a
folder holding the landed tables as ``<name>.parquet``, and returns a DataFrame."""
