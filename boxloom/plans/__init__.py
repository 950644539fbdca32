"""Jobs over a dataset folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet table per name.  Jobs that must
write files put them under a fresh folder below ``spark.checkpoint.dir``.
"""
