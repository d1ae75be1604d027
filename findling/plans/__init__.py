"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each job module's
``*_sql`` counterpart defines the expected results in DuckDB SQL, and the tests compare the two.
"""
