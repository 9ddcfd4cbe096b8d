"""motorlens: Spark-native analytics for a used-car marketplace and a dealer car-loan business.

The library turns raw CRM, listing, traffic, accounting and loan tables into deduplicated
fact tables and business metrics. Every operator is a plain function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans it and nothing is collected
to the driver.

Layout:
    sources    table schemas, readers and writers (Parquet, CSV, JSON)
    functions  column expressions: key normalization, dates, JSON attributes, recoding
    operators  reusable DataFrame operators: latest-per-key, membership flags, rollups, ...
    plans      the marketplace and lending business logic composed from the operators
    streaming  incremental (Structured Streaming) maintenance of fact tables
    jobs       ready-made entry points taking (spark, data_dir)
"""

__version__ = "0.1.0"
