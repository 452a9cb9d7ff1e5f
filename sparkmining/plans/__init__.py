"""Whole jobs: each reads the raw tables of a folder and returns its result.

Every job function takes ``(spark, tables_dir)``; jobs that write files put them
in a fresh folder under the shared ``spark.checkpoint.dir``.
"""
