"""Jobs that aggregate predicted shipping spend by day or month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from parcelshift.functions.columns import alias_columns
from parcelshift.plans.charges import predicted_charges, priced_predictions
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Period, Study
from parcelshift.sources.tables import Data, Sources

COST_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def monthly_predicted_spend(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate predicted spend per site and carrier for each full calendar month that overlaps the date range."""
    default_start, default_end = study.reports.spend or study.dates
    months = Period("spend", start or default_start, end or default_end).months()
    return (
        predicted_charges(Sources.of(spark, data)["predicted_costs"], study.scope)
        .filter(col("ship_date").between(months[0].start, months[-1].end))
        .groupBy(
            *alias_columns(
                month_start="trunc(ship_date, 'month')",
                month_end="last_day(ship_date)",
                site="coalesce(site, 'unknown')",
                carrier="carrier",
            )
        )
        .agg(
            *alias_columns(
                n_rows="count(*)",
                n_priced="count(cost)",
                total_cost="sum(cost)",
                mean_cost="avg(cost)",
            )
        )
    )


def approx_cost_quantiles(
    spark: SparkSession,
    data: Data,
    study: Study = SAMPLE_STUDY,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute approximate quantiles of predicted package cost per day and carrier. Count, min and max are exact."""
    approx_quantiles = percentile_approx(
        "cost", list(COST_QUANTILES.values()), round(1 / rank_error)
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(COST_QUANTILES)
    ]
    return (
        priced_predictions(Sources.of(spark, data)["predicted_costs"], study)
        .groupBy("ship_date", "carrier")
        .agg(
            *alias_columns(
                n_rows="count(*)",
                min_cost="min(cost)",
                quantiles=approx_quantiles,
                max_cost="max(cost)",
            )
        )
        .selectExpr(
            "ship_date", "carrier", "n_rows", "min_cost", *quantile_exprs, "max_cost"
        )
    )
