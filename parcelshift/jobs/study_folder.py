"""Storage layout for a study's extracts and versioned results."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from parcelshift.settings import Study
from parcelshift.sources.extracts import ExtractTable
from parcelshift.sources.paths import SharedPath
from parcelshift.sources.scratch import resolve_output_folder
from parcelshift.sources.versions import iter_committed_versions, new_version

log = logging.getLogger(__name__)


def fact_file_extracts(folder: SharedPath) -> ExtractTable:
    """Return the order facts table for a folder of Parquet files from any writer, optionally partitioned by period."""
    return ExtractTable(folder, "period", ["batch_date"])


class StudyFolder:
    """A study's subfolder of the output folder, named after the event and its date range."""

    def __init__(
        self, spark: SparkSession, study: Study, output: str | None = None
    ) -> None:
        self.study = study
        name = f"{quote(study.event_name, safe='')}_{study.control.start}_{study.treatment.end}"
        self.path = resolve_output_folder(spark, output) / name
        self.order_costs = ExtractTable(
            self.path / "order_costs", "period", ["batch_date"]
        )
        self.weekly_costs = ExtractTable(
            self.path / "weekly_order_costs", "week_start", ["batch_date"]
        )
        self.order_facts = fact_file_extracts(self.path / "order_facts")

    def save_periods(self, table: ExtractTable, df: DataFrame) -> DataFrame:
        """Overwrite a table with one partition per period, log the row counts and return the saved data."""
        table.save(df, made_with=self.study.data_settings())
        saved_df = table.read()
        row_counts = dict(saved_df.groupBy("period").count().collect())
        for period in self.study.periods:
            log.info(
                "saved %d orders of period %s in %s",
                row_counts.get(period.name, 0),
                period.name,
                table.root,
            )
        return saved_df

    def saved_facts(self) -> DataFrame:
        """Read the facts from the latest data run. Raise if its periods, scope, clock or cost rules do not match."""
        expected_settings = json.loads(self.study.data_settings())
        saved_settings = json.loads(self.order_facts.made_with() or "{}")
        if mismatches := [
            name
            for name in saved_settings
            if saved_settings[name] != expected_settings[name]
        ]:
            raise ValueError(
                f"the facts in {self.path} were made with other {', '.join(mismatches)}; run the data step"
            )
        try:
            return self.order_facts.read()
        except FileNotFoundError:
            raise FileNotFoundError(
                f"no order facts are saved in {self.path}; run the data step first"
            ) from None

    @contextmanager
    def new_results(self, name: str = "results") -> Iterator[SharedPath]:
        """Yield a new results folder that replaces earlier versions of ``name`` if the ``with`` block succeeds."""
        with new_version(
            self.path / name, whole=True, facts=self._facts_version()
        ) as folder:
            yield folder
        log.info("saved %s", folder)

    def results(self, name: str = "results") -> SharedPath:
        """Return the latest committed results folder. Results that predate the last data run are rejected as stale."""
        latest = next(iter_committed_versions(self.path / name), None)
        if latest is None or latest.notes["facts"] != self._facts_version():
            raise FileNotFoundError(f"{self.path} has no {name} for its current facts")
        return latest.folder

    def _facts_version(self) -> int | None:
        return next(
            (
                version.number
                for version in iter_committed_versions(self.order_facts.history)
            ),
            None,
        )
