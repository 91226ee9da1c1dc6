"""Named queries bound to a folder of input tables: ``fn(spark, folder) -> DataFrame``.

A folder holds ``order_records.parquet``, ``customer_records.parquet`` and
``product_catalog.parquet``.  Each function builds a lazy plan; nothing runs until the
caller acts on the result (jobs that write tables run their writes when called).
"""
