"""Predefined jobs that run on a directory of archived tables.

Each job is a function of ``(spark, data_dir)`` that returns its result. ``data_dir`` contains the
tables in ``tocsin.schemas.INPUT_TABLES``. Streaming jobs replay their input table to completion.
Anything a job persists is written to a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job computes the same result in DuckDB SQL, as an independent check.
"""

# Default reference time for charts and other trailing windows.
AS_OF = "2024-01-20 12:30:45"
