"""Base class for streaming jobs, with an idempotent sink that commits each micro-batch exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strandloom.scaling.checkpoints import checkpoint
from strandloom.sources.batches import BatchLog
from strandloom.sources.folders import Folder, Location


class StreamingJob(ABC):
    """A streaming job that commits each micro-batch's output tables to a batch log under the same batch ID."""

    output_mode = "append"
    result_columns: str

    def __init__(self, spark: SparkSession, state_dir: Location):
        self.spark = spark
        self.folder = Folder.at(state_dir)
        self.log = BatchLog(spark, self.folder / "tables")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""
        return stream_df

    @abstractmethod
    def tables(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the DataFrames to write for one micro-batch of `transform` output, keyed by table name."""

    @abstractmethod
    def _stored_result(self) -> DataFrame:
        """Build the result from the stored tables. Requires at least one committed batch."""

    def result(self) -> DataFrame:
        """Return the result over all committed batches, or an empty DataFrame if there are none."""
        empty_df = self.spark.createDataFrame([], self.result_columns)
        return (
            self._stored_result().select(*empty_df.columns)
            if self.log.committed()
            else empty_df
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a `trigger_interval` such as `1 minute`; if omitted, process available data and stop."""
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store)
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, because evaluating a batch is what updates the state store.
        batch_df = checkpoint(batch_df)
        if batch_id not in self.log.committed():
            self.log.append(self.tables(batch_df), batch_id)
