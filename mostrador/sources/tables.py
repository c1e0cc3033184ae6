"""Reading tables from a folder of Parquet datasets (``<folder>/<name>.parquet``).

Stored tables are read with their declared schema; a table that does not
exist yet reads as an empty DataFrame with the same columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.schemas import ML_ORDER_PAGE, MONEY, SHOPIFY_ORDER_PAGE, STORED_TABLES

PAGE_SCHEMAS = {"ml_order_pages": ML_ORDER_PAGE, "shopify_order_pages": SHOPIFY_ORDER_PAGE}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def parquet_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` conformed to ``schema``; a missing path gives an empty table."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if not _missing(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table with its declared column types."""
    schema, _ = STORED_TABLES[name]
    return read_parquet_or_empty(spark, table_path(folder, name), schema)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw or rule table as landed; order pages with their declared schema."""
    reader = spark.read.schema(PAGE_SCHEMAS[name]) if name in PAGE_SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Every row of a stored table in primary-key order, money and product
    measures widened to ``decimal(18,2)``."""
    schema, key = STORED_TABLES[name]
    df = read_stored(spark, folder, name)
    widened = [
        F.col(f.name)
        if f.name in key
        else F.col(f.name).cast(MONEY if isinstance(f.dataType, T.DecimalType) else T.LongType()).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*widened).orderBy(*key)


class Tables:
    """Named tables of one folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def stored(self, name: str) -> DataFrame:
        return read_stored(self.spark, self.folder, name)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def daily_units(self) -> DataFrame:
        return self.stored("daily_units")

    @property
    def daily_revenue(self) -> DataFrame:
        return self.stored("daily_revenue")

    @property
    def bank_snapshots(self) -> DataFrame:
        return self.stored("bank_snapshots")

    @property
    def expense_entries(self) -> DataFrame:
        return self.stored("expense_entries")

    @property
    def ad_spend(self) -> DataFrame:
        return self.stored("ad_spend")

    @property
    def listing_map(self) -> DataFrame:
        return self.raw("listing_map")

    @property
    def title_rules(self) -> DataFrame:
        return self.raw("title_rules")

    @property
    def amazon_report(self) -> DataFrame:
        return self.raw("amazon_report")

    @property
    def liverpool_report(self) -> DataFrame:
        return self.raw("liverpool_report")

    @property
    def ml_order_pages(self) -> DataFrame:
        return self.raw("ml_order_pages")

    @property
    def shopify_order_pages(self) -> DataFrame:
        return self.raw("shopify_order_pages")

    @property
    def sheet_uploads(self) -> DataFrame:
        return self.raw("sheet_uploads")

    @property
    def ad_spend_entries(self) -> DataFrame:
        return self.raw("ad_spend_entries")
