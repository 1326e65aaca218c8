"""Runs streaming queries that write to committed tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans.run import Run
from pricetide.sources.tables import Source, stream_table
from pricetide.stores.tables import WriteId


@dataclass(frozen=True)
class StreamJob:
    """A named stream over one input table, with the run whose tables it maintains."""

    name: str
    rows: DataFrame
    run: Run

    @classmethod
    def open(
        cls,
        name: str,
        table: str,
        spark: SparkSession,
        source: Source,
        *,
        files_per_batch: int | None = None,
        **options,
    ) -> "StreamJob":
        """Read `table` as a stream and all others as static. `options` are passed to `Run.open`."""
        stream = stream_table(spark, source, table, files_per_batch)
        return cls(name, stream, Run.open(spark, source, **options))

    def drain(
        self,
        stream: DataFrame,
        sink: Callable[[WriteId, DataFrame], object],
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch to the sink until all data available at the start is processed.

        After a crash, Spark replays the last batch with the same batch ID. The sink receives it in
        the write ID, so tables with non-idempotent merges can skip batches already committed.
        """
        writer = (
            stream.writeStream.queryName(f"{self.name} into {self.run.folder.path}")
            .outputMode(output_mode)
            .option(
                "checkpointLocation", (self.run.folder / "checkpoints" / self.name).path
            )
            .trigger(availableNow=True)
            .foreachBatch(lambda df, batch_id: sink(WriteId(self.name, batch_id), df))
        )
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
