"""Batch jobs that read, transform and write the lake's tables.

Each table is updated atomically and each job is idempotent, so an interrupted job can be rerun.
"""
