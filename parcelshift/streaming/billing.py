"""Streaming jobs on invoices and cost predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    sequence,
    struct,
    to_json,
    unix_date,
)

from parcelshift.functions.carriers import SERVICES
from parcelshift.functions.columns import alias_columns
from parcelshift.operators.comparison import ARM_SIZES, arm_means
from parcelshift.operators.rows import stack
from parcelshift.plans.charges import (
    carrier_charges,
    priced_predictions,
    build_invoice_rank_struct,
)
from parcelshift.sample import SAMPLE_STUDY
from parcelshift.settings import Study
from parcelshift.sources.extracts import ExtractTable
from parcelshift.streaming.runner import StreamRun


def stream_best_invoice(
    spark: SparkSession,
    data: str,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the top-ranked invoice line per package and carrier. A smaller adjustment never replaces it.

    Lines without a tracking number are quarantined in the ``untracked_lines`` folder. They go through the same
    aggregation, keyed by the full row and counted, so that the invoices are read only once.
    """
    run = StreamRun.of(spark, data, output, files_per_batch)
    lines = carrier_charges(run.streams, study)
    amount_columns = ("rank_amount", "cost", "base_cost")
    key = coalesce("tracking_number", to_json(struct(*lines.columns)))
    group_keys = {
        "key": key,
        "carrier": "carrier",
        "tracked": "tracking_number IS NOT NULL",
    }
    best_lines = lines.groupBy(*alias_columns(**group_keys)).agg(
        F.max(build_invoice_rank_struct(amount_columns, ("bill_weight",))).alias(
            "line"
        ),
        count("*").alias("copies"),
    )
    saved_lines = run.upsert("best_invoice", best_lines, list(group_keys))
    untracked_lines = saved_lines.filter("NOT tracked").select(
        from_json("key", lines.schema).alias("line"),
        explode(sequence(lit(1), "copies")),
    )
    ExtractTable(run.folder / "untracked_lines", by="carrier").save(
        untracked_lines.select("line.*")
    )
    return saved_lines.filter("tracked").selectExpr(
        "carrier",
        "key AS tracking_number",
        *(f"line.{name}" for name in (*amount_columns, "bill_weight")),
    )


def stream_invoice_match(
    spark: SparkSession,
    data: str,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each OnTrac shipment's base cost, using the prediction until an invoice in its date window arrives.

    A stream-stream join cannot update rows it has already emitted. Instead, each package's distinct dated amounts
    are kept in state, and each micro-batch recomputes the matches for its updated packages from that state alone.
    """
    run = StreamRun.of(spark, data, output, files_per_batch)
    predictions = run.streams["predicted_costs"].filter(
        col("carrier").isin(*SERVICES["ontrac"])
    )
    package_amounts = (
        stack(
            predictions.selectExpr(
                "tracking_number", "ship_date AS day", "base_rate", "true AS shipped"
            ),
            run.streams["ontrac_invoices"].selectExpr(
                "shipment_tracking_number AS tracking_number",
                "invoice_date AS day",
                "ground_service_charge_cost",
            ),
        )
        .filter("tracking_number IS NOT NULL AND day IS NOT NULL")
        .groupBy("tracking_number")
        .agg(
            expr(
                "collect_set(struct(day, shipped, base_rate, ground_service_charge_cost)) AS amounts"
            )
        )
    )
    match_invoices = partial(
        _match_shipments_to_invoices, padding_days=study.scope.padding_days
    )
    empty_matches = match_invoices(spark.createDataFrame([], package_amounts.schema))
    table = run.keyed_table(
        "invoice_match", ["tracking_number", "ship_date"], empty_matches
    )
    run.for_each_update(
        "invoice_match",
        package_amounts,
        lambda batch_df, batch_id: table.upsert(match_invoices(batch_df), batch_id),
    )
    return table.read()


def _match_shipments_to_invoices(packages: DataFrame, padding_days: int) -> DataFrame:
    """Match each package and ship date to the package's highest invoiced amount within ``padding_days``."""
    date_window = (
        Window.partitionBy("tracking_number")
        .orderBy(unix_date("day"))
        .rangeBetween(-padding_days, padding_days)
    )
    return (
        packages.select("tracking_number", inline("amounts"))
        .groupBy("tracking_number", "day")
        .agg(
            *alias_columns(
                shipped="bool_or(shipped)",
                predicted="max(base_rate)",
                invoiced="max(ground_service_charge_cost)",
            )
        )
        .withColumn("invoiced_base", F.max("invoiced").over(date_window))
        .filter("shipped")
        .selectExpr(
            "tracking_number",
            "day AS ship_date",
            "predicted AS predicted_base",
            "invoiced_base",
            "coalesce(invoiced_base, predicted, 0) AS base_cost",
            "int(invoiced_base IS NULL) AS null_invoice",
        )
    )


def stream_cost_monitor(
    spark: SparkSession,
    data: str,
    study: Study = SAMPLE_STUDY,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert a summary of pre- and post-treatment predicted package cost per site and carrier during the rollout."""
    run = StreamRun.of(spark, data, output, files_per_batch)
    summary = (
        priced_predictions(run.streams["predicted_costs"], study)
        .fillna({"site": "unknown"})
        .groupBy("site", "carrier")
        .agg(*alias_columns(**ARM_SIZES, **arm_means("cost")))
    )
    return run.upsert("cost_monitor", summary, ["site", "carrier"])
