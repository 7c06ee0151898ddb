"""Built-in jobs over a directory of review tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write data also take ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Reruns with the same directory are idempotent: the job resumes or repeats without adding duplicate rows.

Each module has a ``_sql`` counterpart with equivalent DuckDB queries. The tests compare the results
of the two.
"""
