"""Runnable jobs that read a study's tables, apply operators and write the result files.

A job takes ``(spark, data_dir)`` and returns its main result. Jobs that write files also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. See
``strandloom.workflows`` for the restartable whole-study workflows, which take DataFrames.
"""
