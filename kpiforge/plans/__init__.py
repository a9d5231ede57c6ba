"""Named jobs: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding one Parquet table per name
(``daily_sales.parquet``, ``channel_groups.parquet``, ...).
"""
