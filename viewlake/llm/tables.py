"""Read text tables from a data directory. Each is a Parquet file or directory, `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.session import configure

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
}

# Spark's default batch sizes (thousands of rows) are too large for rows that hold whole documents.
_TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.orc.columnarReaderBatchSize": "256",
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings, with smaller batch sizes for document-sized rows."""
    for key, value in _TEXT_SETTINGS.items():
        spark.conf.set(key, value)
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with its declared schema."""
    reader = configure_for_text(spark).read.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")
