"""Schema definitions and schema validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
VECTOR = ArrayType(DOUBLE)

# Source types that may be cast to each target type. Timezone-aware timestamps become session-local time.
_UPCAST_SOURCE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"date", "timestamp"},
    "array<double>": {"array<float>"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALE_FIELDS = dict(
    invoice_id=LONG,
    customer_id=LONG,
    customer_name=TEXT,
    product_id=LONG,
    product_name=TEXT,
    delivered_at=TIME,
    quantity=DOUBLE,
    product_amount=DOUBLE,
    total_amount=DOUBLE,
)
_RUN_LABELS = dict(family=TEXT, rating_kind=TEXT, algorithm=TEXT, leave_one_out=FLAG)

EXPORT_FIELDS = build_schema(**_SALE_FIELDS)
INVOICE_LINES = build_schema(line_id=LONG, **_SALE_FIELDS)
EXPORT_LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
PRODUCTS = build_schema(product_id=LONG, product_name=TEXT)
CUSTOMERS = build_schema(customer_id=LONG, customer_name=TEXT)
RATINGS = build_schema(
    customer_id=LONG, product_id=LONG, rating=DOUBLE, rating_kind=TEXT, split=TEXT
)
OFFER_LISTS = build_schema(
    customer_id=LONG, run_id=LONG, leave_one_out=FLAG, list_rank=INT, product_id=LONG
)
CUSTOMER_FACTORS = build_schema(customer_id=LONG, bias=DOUBLE, factors=VECTOR)
PRODUCT_FACTORS = build_schema(product_id=LONG, bias=DOUBLE, factors=VECTOR)

# The logs store metrics as strings, with '-' for missing values.
TRAINING_METRICS = ("n_trials", "tuning_score", "tuning_seconds", "fit_seconds")
SUMMARY_METRICS = (
    "precision_at_n",
    "recall_at_n",
    "hit_rate",
    "list_uniqueness",
    "coverage",
)
EVALUATION_METRICS = (*SUMMARY_METRICS, "loo_rate", "eval_seconds")

TRAINING_LOG = build_schema(
    entry_id=LONG,
    run_id=LONG,
    logged_at=TIME,
    **_RUN_LABELS,
    search_kind=TEXT,
    params=TEXT,
    tuning_metric=TEXT,
    **dict.fromkeys(TRAINING_METRICS, TEXT),
)
EVALUATION_LOG = build_schema(
    entry_id=LONG,
    run_id=LONG,
    logged_at=TIME,
    **_RUN_LABELS,
    list_size=INT,
    metric_basis=TEXT,
    hit_threshold=INT,
    hit_customers=LONG,
    eligible_customers=LONG,
    **dict.fromkeys(EVALUATION_METRICS, TEXT),
)
SEARCH_TRIALS = build_schema(
    run_id=LONG,
    trial=LONG,
    **_RUN_LABELS,
    search_kind=TEXT,
    params=TEXT,
    fit_seconds=DOUBLE,
    **{
        f"{split}_{metric}": DOUBLE
        for metric in ("rmse", "auc", "precision", "recall")
        for split in ("train", "test")
    },
)
CV_RESULTS = build_schema(
    study_id=LONG,
    rating_kind=TEXT,
    algorithm=TEXT,
    test_rmse=DOUBLE,
    train_rmse=DOUBLE,
    fit_seconds=DOUBLE,
    test_seconds=DOUBLE,
)


def enforce_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, or raise a ``SchemaError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] not in {
            expected_type,
            *_UPCAST_SOURCE_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])
