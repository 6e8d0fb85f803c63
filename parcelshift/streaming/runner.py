"""Read source tables as streams and run streaming queries until all available data is processed.

Rows can arrive days late and none may be dropped, so the jobs set no watermark. Their state therefore grows with
the number of keys, and is stored in RocksDB rather than on the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from parcelshift.session import session_settings
from parcelshift.sources.paths import SharedPath
from parcelshift.sources.schemas import schema_ddl
from parcelshift.sources.scratch import resolve_output_folder
from parcelshift.sources.tables import Sources, table_path
from parcelshift.sources.upserts import KeyedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job, which processes the files added since the previous run and then stops.

    The job's checkpoint and output table are stored in ``folder``, so a run in the same folder resumes where the
    previous one ended or failed. ``streams`` and ``tables`` expose the sources as streaming and static DataFrames.
    """

    folder: SharedPath
    streams: Sources
    tables: Sources

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        files_per_batch: int | None,
    ) -> StreamRun:
        def read_stream(table: str) -> DataFrame:
            path = table_path(data_dir, table)
            reader = spark.readStream.schema(schema_ddl(table))
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            # The file source accepts a single file only as a glob pattern.
            return reader.parquet(
                f"{path[:-1]}[{path[-1]}]"
                if SharedPath(spark, path).is_file()
                else path
            )

        return cls(
            resolve_output_folder(spark, output),
            Sources(read_stream),
            Sources.of(spark, data_dir),
        )

    def keyed_table(
        self, name: str, keys: Sequence[str], template_df: DataFrame
    ) -> KeyedTable:
        """Return a keyed table in the run's folder, which reads as empty until the first write."""
        return KeyedTable(self.folder / name, keys, empty_schema=template_df.schema)

    def upsert(
        self, name: str, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate into a keyed table and return the table's contents.

        Each micro-batch writes the current rows for its updated keys, so replaying one after a failure is idempotent.
        """
        table = self.keyed_table(name, keys, aggregated_df)
        self.for_each_update(name, aggregated_df, table.upsert)
        return table.read()

    def for_each_update(
        self,
        name: str,
        aggregated_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        self._catch_up(
            name,
            aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def append(self, name: str, stream_df: DataFrame, by: str) -> DataFrame:
        """Append a stream exactly once to a Parquet table partitioned on ``by``, and return the table's contents."""
        output_path = self.folder / name
        self._catch_up(
            name,
            stream_df.writeStream.format("parquet")
            .partitionBy(by)
            .option("path", str(output_path)),
        )
        return (
            self.folder.spark.read.schema(stream_df.schema)
            .parquet(str(output_path))
            .select(*stream_df.columns)
        )

    def _catch_up(self, name: str, writer: DataStreamWriter) -> None:
        spark = self.folder.spark
        missing_settings = {
            key: value
            for key, value in _STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, missing_settings):
            checkpoint = self.folder / "checkpoints" / name
            query = (
                writer.option("checkpointLocation", str(checkpoint))
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
