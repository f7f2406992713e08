"""Whole jobs and reports. Each public function takes ``(spark, data_dir)``.

``data_dir`` is a folder holding the trip tables (``hv_trips.parquet``,
``legacy_trips.parquet``), the lookups (``taxi_zones.parquet``,
``platform_names.parquet``), the feature checkpoint (``surge_features.parquet``)
and model scores (``scored_trips.parquet``). Each returns a DataFrame; nothing
is collected unless a job needs a fitted model or a scalar.
"""
