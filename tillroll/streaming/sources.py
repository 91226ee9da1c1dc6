"""Streaming readers of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.landing import customer_landing, order_landing


def landing_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The parquet files of a landing table as a stream; ``path`` is the table's folder, to which
    files are added, or its only file."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(location).isFile():  # a stream reads folders only
        return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())
    return reader.parquet(path)


def order_line_stream(spark: SparkSession, path: str, schema, files_per_trigger=None, tokens: bool = True) -> DataFrame:
    """Streamed order lines with text data columns, null tokens applied unless ``tokens`` is off."""
    return order_landing(landing_stream(spark, path, schema, files_per_trigger), tokens)


def customer_line_stream(spark: SparkSession, path: str, schema, files_per_trigger=None) -> DataFrame:
    """Streamed customer lines with text data columns, null tokens applied."""
    return customer_landing(landing_stream(spark, path, schema, files_per_trigger))
