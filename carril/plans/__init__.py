"""Jobs over the raw tables of a motor-insurance sales warehouse.

Every job takes ``(spark, tables_dir, **parameters)`` and returns a DataFrame; parameters
default to the warehouse's own values. ``tables_dir`` holds one Parquet table per feed.
"""
