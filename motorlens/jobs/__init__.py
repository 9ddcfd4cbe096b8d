"""Ready-made jobs: each takes ``(spark, data_dir, **params)`` and returns a DataFrame.

``data_dir`` holds one Parquet folder per logical table (``listings.parquet``, ...).
"""
