"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import frame

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases that commonly break text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "Two WORDS",
    "two words",
    "İstanbul ǅ straße ΣΟΦΟΣ 中文 😀👩‍👩‍👧 é\xa0x y\x00z\x1c",
    "it's 'LL we'll ''s  <|endoftext|><|endoftext|> 12,345.6\n\n\nend  ",
    "line\r\nline\r\n\r\n other line \n",
    "x" * 70_000,
    "many short words " * 30_000,
]

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ru", "mi", "ta", "no"],
    "br": ["brel", "stu", "wend", "ish", "gro", "ump", "ath"],
    "zé": ["zé", "oux", "qua", "llé", "çon", "aie", "vy"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts as rows, plus a duplicate row, a duplicate ID and the int64 boundary IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[4],
        (3, "another text under a used id"),
        (-(2**63), "a"),
        (2**63 - 1, "last"),
    ]


def make_texts_df(spark: SparkSession, texts: list) -> DataFrame:
    return frame(spark, list(enumerate(texts)), TEXT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add a string column for each given name, plus a column with a dotted name and a map column."""
    edge_case_columns = {
        "meta.origin": F.lit("kept"),
        "tags": F.create_map(F.lit("k"), F.lit(1)),
    }
    return df.withColumns(
        dict.fromkeys(column_names, F.lit("mine")) | edge_case_columns
    )


def write_table(output_dir, name: str, rows: list[tuple], ddl: str) -> None:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, f"{output_dir}/{name}.parquet")
