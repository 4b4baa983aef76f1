"""Ingestion of point-of-sale (POS) exports: CSV files with a header. A malformed line never affects other lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketrec import schemas
from basketrec.functions.text import parse_decimal, parse_integer, parse_time
from basketrec.operators.joins import Lookup
from basketrec.operators.ordering import with_running_total
from basketrec.session import session_settings
from basketrec.sources.files import Folder
from basketrec.sources.store import Table
from basketrec.workspace import materialize

_LINE_KEY_FIELDS = dict(file_name=schemas.TEXT, line_no=schemas.LONG)
_FIELDS = {field.name: field.dataType for field in schemas.EXPORT_FIELDS}
LOADED_LINES = schemas.build_schema(line_id=schemas.LONG, **_LINE_KEY_FIELDS, **_FIELDS)
QUARANTINED_LINES = schemas.build_schema(
    **_LINE_KEY_FIELDS, line_text=schemas.TEXT, problem=schemas.TEXT
)

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(_FIELDS) - 1}}}\z"
)
_IDS_PER_BATCH = 10**13
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}
_PARSERS = {
    schemas.LONG: parse_integer,
    schemas.DOUBLE: parse_decimal,
    schemas.TIME: parse_time,
}


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header ``line_text`` into nine typed fields. Invalid lines get nulls and a ``problem`` code.

    The code is ``shape`` for bad quoting or a wrong field count, ``number`` for a missing invoice id or an
    unparseable id or amount, and ``time`` for an unparseable timestamp. Blank lines are skipped. Spark's CSV reader
    tolerates stray quotes and loosely formatted numbers, so structure is validated before it runs and types after.
    """
    string_schema = schemas.build_schema(**dict.fromkeys(_FIELDS, schemas.TEXT)).toDDL()
    text = F.col("line_text")
    raw = F.col("raw")
    typed = F.col("typed")

    def parse_field(name: str) -> Column:
        field = F.nullif(raw[name], F.lit(""))
        return (
            field if _FIELDS[name] == schemas.TEXT else _PARSERS[_FIELDS[name]](field)
        ).alias(name)

    def has_parse_error(*data_types) -> Column:
        failures = [
            (raw[name] != "") & typed[name].isNull()
            for name in _FIELDS
            if _FIELDS[name] in data_types
        ]
        return F.array_contains(F.array(*failures), True)

    error_code = (
        F.when(raw.isNull(), "shape")
        .when(
            typed["invoice_id"].isNull()
            | has_parse_error(schemas.LONG, schemas.DOUBLE),
            "number",
        )
        .when(has_parse_error(schemas.TIME), "time")
    )
    fields = [F.when(F.isnull("problem"), typed[name]).alias(name) for name in _FIELDS]
    return (
        lines.filter((F.col("line_no") != 1) & (text != ""))
        .withColumn(
            "raw",
            F.when(
                text.rlike(_VALID_LINE_PATTERN),
                F.from_csv(text, string_schema, _CSV_OPTIONS),
            ),
        )
        .withColumn("typed", F.struct(*map(parse_field, _FIELDS)))
        .withColumn("problem", error_code)
        .select(*lines.columns, "problem", *fields)
    )


class ExportLoader:
    """Loads export files into the typed ``lines`` table under ``output_dir``, routing invalid lines to ``quarantine``.

    ``line_id`` is assigned in ingestion order, so the table can be cleaned like any other invoice lines.
    """

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self.spark = spark
        self.inbox = input_dir.rstrip("/")
        self.folder = output_dir
        self.lines = Table(spark, f"{output_dir}/lines", LOADED_LINES)
        self.quarantine = Table(spark, f"{output_dir}/quarantine", QUARANTINED_LINES)

    def load_new_files(self, files_per_batch: int = 10_000) -> "ExportLoader":
        """Incrementally load new files. Each file is ingested exactly once, even across restarts."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True, lineSep="\n"
        )
        raw_df = reader.text(self.inbox).select(
            self._relative_path().alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.regexp_replace("value", r"\r\z", "").alias("line_text"),
        )
        writer = raw_df.writeStream.foreachBatch(self._load_batch).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        # POS systems send many small files. By default Spark would use one listing task per file and read few per task.
        small_file_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": self.spark.sparkContext.defaultParallelism,
            "spark.sql.files.openCostInBytes": 256 * 1024,
        }
        with session_settings(self.spark, small_file_settings):
            writer.trigger(availableNow=True).start().awaitTermination()
        return self

    def outcomes(self) -> DataFrame:
        """Return every ingested line with either its typed fields or its ``problem`` code."""
        rejected_df = self.quarantine.read().drop("line_text")
        return rejected_df.unionByName(
            self.lines.read().drop("line_id"), allowMissingColumns=True
        )

    def _relative_path(self) -> Column:
        path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        prefix = Folder(self.spark, self.inbox).absolute_path + "/"
        return F.substr(path, F.instr(path, prefix) + len(prefix))

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            parse_export_lines(_with_line_numbers(batch_df, batch_id * _IDS_PER_BATCH))
        )
        self.lines.append(parsed_df.filter("problem IS NULL"), f"batch {batch_id}")
        self.quarantine.append(
            parsed_df.filter("problem IS NOT NULL"), f"batch {batch_id}"
        )


def _with_line_numbers(raw_df: DataFrame, id_offset: int) -> DataFrame:
    """Number the lines within each file (``line_no``) and across all files (``line_id``) without shuffling them.

    Large files are read in blocks, and line order is preserved within a block. Only the per-block line counts
    are shuffled to compute each block's end offset.
    """
    block_keys = ["file_name", "block_start"]
    indexed_df = materialize(
        raw_df.withColumn("arrival", F.monotonically_increasing_id())
    )
    block_stats = indexed_df.groupBy(*block_keys).agg(
        F.max("arrival").alias("last"), F.count("*").alias("n_lines")
    )
    end_offsets = with_running_total(
        block_stats, [], block_keys, F.col("n_lines"), "end_in_batch"
    ).withColumn(
        "end_in_file",
        F.sum("n_lines").over(Window.partitionBy("file_name").orderBy("block_start")),
    )
    offset_from_end = F.col("last") - F.col("arrival")
    line_id = F.col("end_in_batch") - offset_from_end + id_offset
    line_no = F.col("end_in_file") - offset_from_end
    joined_df = Lookup.measured(end_offsets).join(indexed_df, block_keys)
    return joined_df.select(
        line_id.alias("line_id"), "file_name", line_no.alias("line_no"), "line_text"
    )
