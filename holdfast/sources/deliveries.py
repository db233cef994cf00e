"""Landing folders that receive Parquet files incrementally from a feed or log."""

import math
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import tune_task_sizes
from holdfast.sources.files import rows_per_file, total_bytes
from holdfast.sources.inputs import locate, read_input
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.scratch import create_scratch_dir

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Deliveries:
    """A file source for one input table, read in batches of `files_per_batch` files."""

    spark: SparkSession
    table: str
    path: str
    files_per_batch: int = 1000

    @classmethod
    def under(cls, spark: SparkSession, folder: str, table: str) -> "Deliveries":
        """Create a source for the files or subfolders in `folder` matching `<table>*.parquet`."""
        return cls(spark, table, f"{folder}/{table}*.parquet")

    @classmethod
    def replay(
        cls, spark: SparkSession, folder: str, table: str, batches: int = REPLAY_BATCHES
    ) -> "Deliveries":
        """Create a source that replays a stored table in about `batches` batches, as in a backfill.

        A folder with enough Parquet files is read in place; any other input is copied first.
        """
        df = read_input(spark, folder, table)
        path = locate(spark, folder, table)
        if len(df.inputFiles()) < max(batches, 2) or not path.endswith(".parquet"):
            path = f"{create_scratch_dir(spark, 'replay')}/{table}"
            df.write.option("maxRecordsPerFile", rows_per_file(df, batches)).parquet(
                path
            )
        file_count = len(cls(spark, table, path)._files())
        return cls(spark, table, path, max(1, math.ceil(file_count / batches)))

    def stream(self) -> DataFrame:
        """Read the files as a streaming DataFrame with the table's declared schema."""
        tune_task_sizes(self.spark, total_bytes(self.spark, self.path))
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def batches(self) -> list[DataFrame]:
        """Read the currently available files as one DataFrame per batch."""
        paths = self._files()
        batch_size = self.files_per_batch
        return [
            self._read(*paths[start : start + batch_size])
            for start in range(0, len(paths), batch_size)
        ]

    def _files(self) -> list[str]:
        return sorted(map(unquote, self._read(self.path).inputFiles()))

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[self.table]).parquet(*paths)
