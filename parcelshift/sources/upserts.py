"""A Parquet-backed table with one row per key and support for upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from parcelshift.operators.rows import keep_first
from parcelshift.sources.paths import SharedPath, save_parquet
from parcelshift.sources.versions import (
    VERSION_COLUMN,
    Version,
    new_version,
    list_active_versions,
)


class KeyedTable:
    """A merge-on-read Parquet table, stored as a full snapshot plus one delta per subsequent upsert.

    An upsert writes only its own rows, so its cost is independent of table size. After ``max_upserts`` deltas, the
    next upsert compacts the table into a new snapshot to keep reads fast. Keys must not be null.
    """

    def __init__(
        self,
        root: SharedPath,
        keys: Sequence[str],
        max_upserts: int = 64,
        empty_schema: StructType | None = None,
    ) -> None:
        self.root = root
        self.keys = list(keys)
        self.max_upserts = max_upserts
        self.empty_schema = empty_schema

    def save(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, whole=True, batch_id=None)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Insert rows, replacing existing rows with the same keys, and return the written rows.

        Upserts are idempotent. ``batch_id`` is recorded in the version metadata to trace files to a micro-batch.
        """
        versions = list_active_versions(self.root)
        written_df = self._write(df, whole=not versions, batch_id=batch_id)
        if len(versions) > self.max_upserts:
            self.save(self.read())
        return written_df

    def read(self) -> DataFrame:
        """Return the latest row for each key. Raises if nothing has been written, unless ``empty_schema`` is set."""
        versions = list_active_versions(self.root)
        if not versions:
            if self.empty_schema is None:
                raise FileNotFoundError(f"nothing is saved in {self.root}")
            return self.root.spark.createDataFrame([], self.empty_schema)
        *deltas, snapshot = versions
        schema = StructType.fromJson(versions[0].notes["schema"])
        df = self._scan([snapshot], schema)
        if deltas:
            updates_df = keep_first(
                self._scan(deltas, schema), self.keys, [desc(VERSION_COLUMN)]
            )
            df = df.join(updates_df, self.keys, "left_anti").unionByName(updates_df)
        return df.select(*schema.names)

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        reader = self.root.spark.read.schema(schema).option("basePath", str(self.root))
        return reader.parquet(*(str(version.folder) for version in versions))

    def _write(self, df: DataFrame, whole: bool, batch_id: int | None) -> DataFrame:
        with new_version(
            self.root, whole=whole, batch_id=batch_id, schema=df.schema.jsonValue()
        ) as folder:
            return save_parquet(df, folder)
