"""Ready-to-run jobs for a cinema chain and a life insurer.

A job takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the tables listed in
:mod:`tablecast.sources.inputs`. Jobs that persist output also take ``store_dir``. Jobs with the
same ``store_dir`` share tables and models; if it is omitted, a job uses a new directory under
``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with DuckDB reference queries that give the exact
results expected by the tests.
"""
