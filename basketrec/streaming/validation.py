"""Streaming validation that splits invoice lines into accepted product sales and quarantined lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketrec.frames import create_local_df
from basketrec.operators.cleaning import ACCEPTED, line_status
from basketrec.sources.files import Folder
from basketrec.streaming.base import StreamJob


class LineValidation(StreamJob):
    """Appends product sales to ``accepted`` and all other lines to ``quarantine``, each with its ``status``."""

    def __init__(self, lines: DataFrame, output_dir: str):
        super().__init__(lines, output_dir)
        self._judged = self.lines.withColumn("status", line_status())

    def accepted(self) -> DataFrame:
        return self._stored("accepted")

    def quarantine(self) -> DataFrame:
        return self._stored("quarantine")

    def result(self) -> DataFrame:
        return self.accepted().unionByName(self.quarantine())

    def _writers(self) -> dict[str, DataStreamWriter]:
        is_accepted = F.col("status") == ACCEPTED
        return {
            name: self._judged.filter(condition)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/{name}")
            for name, condition in {
                "accepted": is_accepted,
                "quarantine": ~is_accepted,
            }.items()
        }

    def _stored(self, name: str) -> DataFrame:
        if not Folder(self.spark, self.folder).has(name):
            return create_local_df(self.spark, [], self._judged.schema.toDDL())
        return self.spark.read.schema(self._judged.schema).parquet(
            f"{self.folder}/{name}"
        )
