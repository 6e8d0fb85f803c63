"""Storage-independent access to a study's source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from parcelshift.session import run_concurrently
from parcelshift.settings import Study
from parcelshift.sources.schemas import conform_to_schema


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a folder of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


@dataclass(frozen=True, eq=False)
class Sources:
    """Source tables by name. Each is lazily loaded and validated against its declared schema on first access.

    ``load`` may be any function from a table name to a DataFrame, such as ``spark.table``. When loading full tables is
    expensive, ``load_for_study`` provides filtered sources for steps that only need a study's periods and scope.
    """

    load: Callable[[str], DataFrame]
    saved_facts: DataFrame | None = None
    parallel_opens: int = 8
    load_for_study: Callable[[Study], Sources] | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Sources:
        """Create sources from a folder of Parquet tables, or return ``data`` if it is already a ``Sources``."""
        if isinstance(data, Sources):
            return data
        return cls(lambda table: spark.read.parquet(table_path(data, table)))

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden. Saved order facts would be stale and are not carried over."""
        return replace(
            self,
            load=lambda table: tables[table] if table in tables else self[table],
            saved_facts=None,
            load_for_study=self.load_for_study
            and (lambda study: self.load_for_study(study).replacing(**tables)),
        )

    def with_facts(self, saved_facts: DataFrame) -> Sources:
        """Return a copy with a study's saved order facts, which its analysis jobs reuse instead of recomputing."""
        return replace(self, load=self.__getitem__, saved_facts=saved_facts)

    def open(self, *tables: str) -> None:
        """Load and validate tables concurrently, since listing files and reading footers is I/O-bound."""
        run_concurrently(
            self.__getitem__,
            [table for table in tables if table not in self._opened],
            self.parallel_opens,
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = conform_to_schema(self.load(table), table)
        return self._opened[table]


Data = str | Sources
