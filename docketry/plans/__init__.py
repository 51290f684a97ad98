"""Batch jobs.

Each job is a function ``job(spark, data_dir, settings=None)`` that validates its settings, writes its outputs, and
returns a report DataFrame.
"""
