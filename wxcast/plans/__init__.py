"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the workload's tables as ``<name>.parquet``.
The jobs are thin compositions of ``wxcast.operators`` and
``wxcast.functions``; the plan is left to Catalyst.
"""
