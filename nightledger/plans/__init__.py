"""Batch jobs. Each takes ``(spark, data_dir)``, reads its input tables from that directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under the session's
``spark.checkpoint.dir``. A ``.sql`` file next to a job is its reference implementation in plain DuckDB SQL, and the
tests compare the job's output against it.
"""
