"""Input table readers with schema enforcement."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketrec import schemas
from basketrec.sources.store import Table

# Maps the headers in the shop systems' product and contact lists to canonical column names.
HEADER_ALIASES = {
    "ProductID": "product_id",
    "productName": "product_name",
    "contactID": "customer_id",
    "fullName": "customer_name",
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read plain Parquet files or a committed ``Table`` and enforce ``schema``."""
    table = Table(spark, path)
    return schemas.enforce_schema(
        table.read() if table.exists() else spark.read.parquet(path), schema, path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a header, matching columns by name. A value that cannot be cast fails the job.

    Disabling ``multi_line`` makes files splittable across tasks, but quoted fields must not contain line breaks.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
    )
    string_schema = schemas.build_schema(**dict.fromkeys(schema.names, schemas.TEXT))
    string_df = schemas.enforce_schema(
        raw_df.withColumnsRenamed(HEADER_ALIASES), string_schema, path
    )
    return string_df.select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read as CSV if the path or glob ends in ``.csv`` or ``.csv.gz``, otherwise as Parquet."""
    reader = (
        read_csv if path.rstrip("/").endswith((".csv", ".csv.gz")) else read_parquet
    )
    return reader(spark, path, schema)


def _table(name: str, schema: StructType) -> cached_property:
    return cached_property(
        lambda tables: read_parquet(tables.spark, tables.path(name), schema)
    )


@dataclass
class Tables:
    """Input tables stored in one directory as ``<name>.parquet``, each loaded lazily on first access."""

    spark: SparkSession
    folder: str

    invoice_lines = _table("invoice_lines", schemas.INVOICE_LINES)
    export_lines = _table("export_lines", schemas.EXPORT_LINES)
    products = _table("products", schemas.PRODUCTS)
    customers = _table("customers", schemas.CUSTOMERS)
    ratings = _table("ratings", schemas.RATINGS)
    offer_lists = _table("offer_lists", schemas.OFFER_LISTS)
    customer_factors = _table("customer_factors", schemas.CUSTOMER_FACTORS)
    product_factors = _table("product_factors", schemas.PRODUCT_FACTORS)
    training_log = _table("training_log", schemas.TRAINING_LOG)
    evaluation_log = _table("evaluation_log", schemas.EVALUATION_LOG)
    search_trials = _table("search_trials", schemas.SEARCH_TRIALS)
    cv_results = _table("cv_results", schemas.CV_RESULTS)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
