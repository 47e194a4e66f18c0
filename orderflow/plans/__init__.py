"""Predefined jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``data_dir`` contains the datasets declared in :mod:`orderflow.sources.datasets`. Jobs that persist
data write to a new folder under ``spark.checkpoint.dir`` and return the data read back from it.
Each module has a ``<module>_sql`` counterpart with DuckDB reference queries used by the tests.
"""
