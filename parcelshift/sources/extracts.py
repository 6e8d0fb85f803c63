"""Parquet extracts partitioned by period, week or day, and CSV exports."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from parcelshift.functions.dates import utc_midnight, to_utc_timestamp_ntz
from parcelshift.session import session_settings
from parcelshift.sources.paths import SharedPath
from parcelshift.sources.versions import (
    iter_committed_versions,
    new_version,
    list_active_versions,
)


class ExtractTable:
    """A table partitioned by the column ``by``, where each partition can be overwritten independently.

    ``root`` is a plain partitioned Parquet table that holds only the current rows, so any reader can use it. New
    partitions are staged in the sibling folder ``history`` and published once all are written. Replaced partitions
    are archived in ``history`` and never deleted. Assumes a single writer at a time.

    Date columns listed in ``int96_dates`` are stored as INT96 timestamps at midnight UTC, for compatibility with
    older Hive-style readers, and are cast back to dates on read.
    """

    def __init__(
        self, root: SharedPath, by: str, int96_dates: Collection[str] = ()
    ) -> None:
        self.root = root
        self.by = by
        self.int96_dates = int96_dates
        self.history = root.sibling(f"_{root.name}_history")

    def save(
        self, df: DataFrame, only: Iterable[object] | None = None, made_with: str = ""
    ) -> None:
        """Overwrite the whole table, or the partitions in ``only``. An interrupted write leaves the table unchanged.

        A partition value with no rows gets no new partition, and its existing one is removed from the table.
        ``made_with`` records the settings used to produce the data.
        """
        output_df = df.withColumns(
            {name: utc_midnight(name) for name in self.int96_dates}
        )
        metadata = {
            "whole": only is None,
            "replaces": [str(value) for value in only or ()],
            "made_with": made_with,
            "schema": output_df.schema.jsonValue(),
        }
        self._move_in_last_save()
        with (
            session_settings(
                df.sparkSession, {"spark.sql.parquet.outputTimestampType": "INT96"}
            ),
            new_version(self.history, **metadata) as folder,
        ):
            output_df.write.partitionBy(self.by).parquet(str(folder / "new"))
        self._move_in_last_save()

    def start_over(self) -> None:
        """Reset the table by archiving all existing partitions."""
        with new_version(
            self.history,
            whole=True,
            replaces=[],
            made_with="",
            schema=StructType().jsonValue(),
        ):
            pass
        self._move_in_last_save()

    def made_with(self) -> str | None:
        """Return the settings recorded by the latest save, or None for externally written files."""
        return next(
            (
                version.notes["made_with"]
                for version in iter_committed_versions(self.history)
            ),
            None,
        )

    def finished(self, made_with: str = "") -> set[str]:
        """Return the partition values whose latest save via ``only`` used these settings, including empty ones."""
        settings_by_partition = {}
        for version in reversed(list_active_versions(self.history)):
            settings_by_partition.update(
                dict.fromkeys(version.notes["replaces"], version.notes["made_with"])
            )
        return {
            value
            for value, settings in settings_by_partition.items()
            if settings == made_with
        }

    def folders(self) -> dict[str, str]:
        """Return a mapping from partition value to folder path."""
        self._move_in_last_save()
        return {
            value: str(folder) for value, folder in self._extracts_in(self.root).items()
        }

    def read(self) -> DataFrame:
        """Read all partitions, even externally written ones. Schemas are merged by name; missing columns are null.

        If there are no partitions, read the Parquet files directly under ``root``. Other files are ignored.
        """
        spark = self.root.spark
        latest_version = next(iter_committed_versions(self.history), None)
        schema = (
            StructType.fromJson(latest_version.notes["schema"])
            if latest_version
            else StructType()
        )
        unpartitioned_files = (
            []
            if latest_version
            else [
                self.root / name
                for name in self.root.child_names()
                if _is_data_file(name)
            ]
        )
        if paths := list(self.folders().values()) or unpartitioned_files:
            reader = spark.read.options(
                basePath=str(self.root), pathGlobFilter="*.parquet", mergeSchema=True
            )
            df = reader.parquet(*map(str, paths))
            if self.by in schema.names:
                df = df.withColumn(self.by, col(self.by).cast(schema[self.by].dataType))
            ordered_columns = dict.fromkeys(
                name for name in (*schema.names, *df.columns) if name in df.columns
            )
            df = df.selectExpr(*(f"`{name}`" for name in ordered_columns))
        elif schema.fields:
            df = spark.createDataFrame([], schema)
        else:
            raise FileNotFoundError(f"nothing is saved in {self.root}")
        ltz_columns = {name for name, dtype in df.dtypes if dtype == "timestamp"}
        timestamps = {
            name: to_utc_timestamp_ntz(name) if name in ltz_columns else col(name)
            for name in self.int96_dates
        }
        return df.withColumns(
            {name: timestamp.cast("date") for name, timestamp in timestamps.items()}
        )

    def _move_in_last_save(self) -> None:
        """Publish the latest committed version. Both phases write a marker file, so an interrupted swap can resume."""
        version = next(iter_committed_versions(self.history), None)
        if version is None or (version.folder / "_MOVED_IN").exists():
            return
        staged_partitions = self._extracts_in(version.folder / "new")
        if not (version.folder / "_MOVED_OUT").exists():
            for value, folder in self._extracts_in(self.root).items():
                if (
                    version.notes["whole"]
                    or value in staged_partitions
                    or value in version.notes["replaces"]
                ):
                    folder.move_into(version.folder / "replaced")
            (version.folder / "_MOVED_OUT").write_text("")
        for folder in staged_partitions.values():
            folder.move_into(self.root)
        (version.folder / "_MOVED_IN").write_text("")

    def _extracts_in(self, folder: SharedPath) -> dict[str, SharedPath]:
        partition_names = (
            name for name in folder.child_names() if name.startswith(f"{self.by}=")
        )
        return {
            unquote(name.partition("=")[2]): folder / name for name in partition_names
        }


def _is_data_file(name: str) -> bool:
    return name.endswith(".parquet") and not name.startswith((".", "_"))


def export_csv(df: DataFrame, folder: SharedPath) -> None:
    """Write a DataFrame to a new folder of CSV files, each with a header."""
    df.write.csv(str(folder), header=True, escape='"')
