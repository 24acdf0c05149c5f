"""Batch jobs, grouped by input dataset. Each module lists its jobs in ``JOBS``.

A job is a function that takes ``(spark, source)`` and returns its main result. Jobs that write tables
also take an ``output`` directory, which defaults to a location under the shared directory.
"""
