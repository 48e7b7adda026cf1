"""Predefined queries that run the warehouse's jobs on a snapshot of its inputs.

Each query takes `(spark, data_dir)` and returns a DataFrame. It treats the snapshot in `data_dir`
as read-only and writes any output to its own workspace.
"""
