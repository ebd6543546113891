"""Ready-to-run jobs of the form ``job(spark, data_dir) -> DataFrame``. Each module lists its jobs in ``__all__``.

``data_dir`` holds the input tables described in ``sources.tables``. Jobs that write output also take
``output_dir``, which defaults to a new directory in the shared storage set by ``spark.checkpoint.dir``.

Each module has a ``*_sql`` counterpart with equivalent DuckDB reference queries, used by the tests.
"""
