"""Streaming source for incoming Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.folders import Folder
from skyledger.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory, or a single file, containing the data of one declared table.

    Without a trigger `interval`, such as "1 minute", a job processes the available data and stops.
    """

    spark: SparkSession
    path: str
    table: str = "requests"
    files_per_batch: int | None = None
    interval: str | None = None

    def rows(self) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        source = Folder(self.spark, self.path)
        if not source.is_file():
            return reader.parquet(source.uri)
        # Spark treats a plain path as a directory, but a glob pattern can match a single file.
        parent_uri, file_name = source.uri.rsplit("/", 1)
        return reader.parquet(f"{parent_uri}/{{{file_name}}}")

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start a streaming query with this source's trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
