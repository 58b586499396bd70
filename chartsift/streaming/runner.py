"""Run streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chartsift.storage import files
from chartsift.storage.scratch import resolve_output_dir
from chartsift.storage.tables import MergeTable

# Without a watermark, state is never evicted, so keep it off the JVM heap. Session config overrides these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming job with a given output folder and trigger interval."""

    spark: SparkSession
    folder: str
    interval: str | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        out_dir: str | None,
        job_name: str,
        interval: str | None,
    ) -> StreamRun:
        return cls(spark, resolve_output_dir(spark, out_dir, job_name), interval)

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def append(self, df: DataFrame, table_name: str) -> DataFrame:
        """Append a streaming DataFrame to the Parquet table ``table_name`` and return that table."""
        self._run(
            df.writeStream.format("parquet").option("path", self.path(table_name))
        )
        return df.sparkSession.read.schema(df.schema).parquet(self.path(table_name))

    def upsert(self, aggregated_df: DataFrame, table: MergeTable) -> DataFrame:
        """Upsert each micro-batch's updates to a streaming aggregation into ``table`` and return that table."""

        def merge_batch(batch_id: str, batch_df: DataFrame) -> None:
            if table.has(batch_id):
                # A replayed batch is not written again, but must still be evaluated so that Spark commits its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.merge(batch_id, batch_df)

        self.each_batch(aggregated_df, merge_batch, output_mode="update")
        return table.read()

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[str, DataFrame], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch's ID and DataFrame. The last batch may be replayed on restart."""
        writer = df.writeStream.outputMode(output_mode)
        self._run(
            writer.foreachBatch(
                lambda batch_df, epoch_id: handler(f"batch-{epoch_id}", batch_df)
            )
        )

    def _run(self, writer: DataStreamWriter) -> None:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = self._start(
            writer.option("checkpointLocation", self.path("progress")).trigger(
                **trigger_options
            )
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A streaming query copies the session config at startup, so the config can be restored immediately afterwards.
        with _START_LOCK:
            unset_keys = [
                key for key in _STATE_SETTINGS if self.spark.conf.get(key, None) is None
            ]
            for key in unset_keys:
                self.spark.conf.set(key, _STATE_SETTINGS[key])
            try:
                return writer.start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)
