"""End-to-end jobs. Each job is a function ``(spark, root)`` that reads the
tables under ``root`` and returns its result as a DataFrame.

Jobs with side effects (loads, snapshots, archives, streams) write under a new
folder below ``spark.checkpoint.dir`` and return what they stored.
"""
