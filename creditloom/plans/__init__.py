"""Predefined plans that run each job and report against a directory of input tables.

A plan is a function of ``(spark, tables)`` that returns a DataFrame. ``tables`` is a directory with one
Parquet table ``<name>.parquet`` per input. Plans that write output use a scratch directory under
``spark.checkpoint.dir``; the jobs in :mod:`creditloom.jobs` take persistent paths instead.

The ``sql`` directory holds plain SQL reference implementations that many plans are tested against.
"""
