"""Built-in jobs, one subpackage per area.

Each job is a function ``(spark, data_dir) -> DataFrame``. ``data_dir`` is a warehouse root, an
export with one ``<table>.parquet`` per table or, for jobs that read raw files, a landing zone.

Jobs that modify tables write to the warehouse ``into``, attaching any missing tables from
``data_dir``; rerun with the same ``into`` to resume. Without ``into``, a new warehouse is created
under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job holds the equivalent DuckDB query, and the tests compare the results.
"""
