"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes ``(spark, data_dir, out_dir)``, processes all files added since its last run in micro-batches of
``files_per_batch`` files, and returns its output table. Checkpoints are stored under ``out_dir``, so repeating the
call resumes an interrupted job; to start from scratch, use a new ``out_dir``.

No watermarks are used, because exports can arrive more than a year late and must still be included.
"""
