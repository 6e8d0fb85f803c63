"""Test that streaming output does not depend on how input is split across files and runs, or on where a run fails."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from parcelshift.definitions import build_query
from parcelshift.sources.tables import table_path
from parcelshift.sources.upserts import KeyedTable
from parcelshift.streaming import billing, routing
from tests.comparing import assert_same_rows, run_sql

STREAMED_TABLES = {
    routing.stream_latest_batch: ["order_items"],
    routing.stream_daily_order_volume: ["order_items"],
    routing.stream_route_enrichment: ["order_items"],
    routing.stream_package_totals: ["shipment_lines"],
    billing.stream_best_invoice: ["fedex_invoices", "ontrac_invoices", "usps_invoices"],
    billing.stream_invoice_match: ["predicted_costs", "ontrac_invoices"],
    billing.stream_cost_monitor: ["predicted_costs"],
}


@pytest.fixture
def deliver(dirty_dir, tmp_path):
    """Provide a function that writes chunks (0-2) of a job's inputs to a landing directory and returns its path."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for table_name in ("locations", "products", "routes"):
        shutil.copy(table_path(dirty_dir, table_name), landing_dir)

    def write_chunks(job, *chunk_ids):
        for table_name in STREAMED_TABLES[job]:
            arrow_table = pq.read_table(table_path(dirty_dir, table_name))
            table_dir = Path(table_path(landing_dir, table_name))
            table_dir.mkdir(exist_ok=True)
            for chunk_id in chunk_ids:
                pq.write_table(
                    arrow_table[chunk_id::3], table_dir / f"{chunk_id}.parquet"
                )
        return str(landing_dir)

    return write_chunks


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_input_across_runs_matches_batch_result(
    spark, dirty_dir, deliver, tmp_path, job
):
    output_dir = str(tmp_path / "output")
    job(spark, deliver(job, 2), output=output_dir)
    result_df = job(spark, deliver(job, 0, 1), output=output_dir, files_per_batch=1)
    assert_same_rows(result_df, run_sql(build_query(job.__name__), dirty_dir))


@pytest.mark.parametrize(
    "job", [routing.stream_package_totals, billing.stream_invoice_match]
)
def test_upsert_is_idempotent_when_batch_is_replayed_after_failure(
    spark, dirty_dir, deliver, tmp_path, monkeypatch, job
):
    output_dir = str(tmp_path / "output")
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, batch_df, batch_id):
        original_upsert(table, batch_df, batch_id)
        raise InterruptedError

    job(spark, deliver(job, 0), output=output_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(spark, deliver(job, 1), output=output_dir)
    assert_same_rows(
        job(spark, deliver(job, 2), output=output_dir),
        run_sql(build_query(job.__name__), dirty_dir),
    )


def test_invoice_lines_without_tracking_number_are_quarantined_once(
    spark, small_dir, tmp_path
):
    for _ in range(2):
        billing.stream_best_invoice(spark, small_dir, output=str(tmp_path))
    expected = run_sql(
        f"SELECT * FROM ({build_query('carrier_charges')}) WHERE tracking_number IS NULL",
        small_dir,
    )
    assert expected.num_rows > 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "untracked_lines")).select(
            *expected.column_names
        ),
        expected,
    )
