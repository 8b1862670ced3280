"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
(exports, snapshots, manifests) write below the session's checkpoint
folder, which on a cluster is shared storage named by
``spark.checkpoint.dir``.
"""
