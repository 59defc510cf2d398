"""Test every plan that can be expressed in SQL against its reference query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from centflow.plans import (
    databases_sql,
    loading_sql,
    purchases_sql,
    rates_sql,
    reports_sql,
    streams_sql,
    transfers_sql,
)
from centflow.plans.index import PLANS
from tests.awkward import EDGE_CASE_ROWS
from tests.building import fallback, get_physical_plan, write_snapshot
from tests.colliding import generate_colliding_tables
from tests.comparing import assert_same_rows, run_sql
from tests.settings import LARGE_SCALE_CONF, changed_settings

REFERENCE_SQL_BY_JOB = {
    "initialize_tables": loading_sql.TABLE_DESCRIPTIONS,
    "validate_orders": loading_sql.VIOLATIONS,
    "append_order_batches": loading_sql.BATCH_OUTCOMES,
    "insert_absent_orders": loading_sql.SOURCE_AFTER_INGESTION,
    "upsert_ledger": loading_sql.LEDGER_AFTER_MARKING,
    "ledger_defaults": loading_sql.LEDGER_WITH_DEFAULTS,
    "date_partitioned_orders": loading_sql.ORDERS_IN_DATE_RANGE,
    "compact_order_store": loading_sql.ORDERS_AFTER_LEDGER_CHANGES,
    "archive_settled_orders": loading_sql.ORDERS_AFTER_ARCHIVING,
    "pending_orders": transfers_sql.PENDING_ORDERS,
    "ledger_left_join": transfers_sql.ORDER_STATES,
    "transfer_preview": transfers_sql.TRANSFER_PREVIEW,
    "batch_counts": transfers_sql.TRANSFER_COUNTS,
    "transfer_orders": transfers_sql.TARGET_AFTER_TRANSFER,
    "transfer_orders_incremental": transfers_sql.SECOND_RUN_ORDERS,
    "transfer_orders_strict": transfers_sql.STRICT_RUNS,
    "transfer_orders_restart": transfers_sql.ORDERS_AFTER_RESTART,
    "transfer_orders_hourly": transfers_sql.FIRST_ELIGIBLE_RUNS,
    "orders_end_to_end": transfers_sql.ORDERS_AFTER_ALL_STAGES,
    "drain_backlog": transfers_sql.DRAIN_LOG,
    "reload_lost_orders": transfers_sql.RELOADED_ORDERS,
    "retry_rejected_orders": transfers_sql.RETRIED_ORDERS,
    "reprice_fallback_orders": transfers_sql.REPRICED_ORDERS,
    "repair_rate_dates": transfers_sql.REPAIRED_RATE_DATES,
    "transfer_orders_database": databases_sql.TRANSFERRED_ORDERS,
    "append_batches_database": databases_sql.SOURCE_AFTER_BATCHES,
    "currency_catalog": rates_sql.CATALOG_HISTORY,
    "rate_snapshots": rates_sql.RATE_HISTORY,
    "daily_rates": rates_sql.DAILY_RATES,
    "effective_rates": rates_sql.EFFECTIVE_RATES,
    "convert_orders": rates_sql.ORDERS_IN_EUR,
    "convert_orders_other_base": rates_sql.ORDERS_IN_USD,
    "convert_at_order_date": rates_sql.ORDERS_PRICED_AT_ORDER_DATE,
    "rate_feed_gaps": rates_sql.FEED_GAPS,
    "rate_jumps": rates_sql.RATE_JUMPS,
    "fallback_drift": rates_sql.FALLBACK_DRIFT,
    "revenue_rollup": reports_sql.REVENUE_ROLLUP,
    "restate_daily_revenue": reports_sql.RESTATED_DAYS,
    "revalue_orders": reports_sql.REVALUATION,
    "top_customers": reports_sql.TOP_CUSTOMERS,
    "reconcile_stores": reports_sql.DISCREPANCIES,
    "daily_control_totals": reports_sql.CONTROL_TOTALS,
    "audit_conversions": reports_sql.CONVERSION_FINDINGS,
    "backlog_by_hour": reports_sql.HOURLY_BACKLOG,
    "resubmitted_orders": reports_sql.RESUBMISSIONS,
    "amount_outliers": reports_sql.AMOUNT_OUTLIERS,
    "purchases_delta": purchases_sql.DUE_SOURCE_ROWS,
    "mart_three_way_join": purchases_sql.ALL_SOURCE_ROWS,
    "mart_new_rows": purchases_sql.NEW_SOURCE_ROWS,
    "mart_stale_rows": purchases_sql.STALE_SOURCE_ROWS,
    "purchases_freshness": purchases_sql.FRESHNESS,
    "purchases_change_reasons": purchases_sql.CHANGE_REASONS,
    "purchases_missed_changes": purchases_sql.MISSED_CHANGES,
    "incomplete_chains": purchases_sql.BROKEN_LINKS,
    "purchases_rebuild": purchases_sql.REBUILT_MART,
    "purchases_refresh": purchases_sql.REFRESHED_MART,
    "purchases_deleted_rows": purchases_sql.ORPHANED_CHAINS,
    "purchases_compaction": purchases_sql.LATEST_UPLOADS,
    "purchases_history": purchases_sql.CHAIN_VERSIONS,
    "purchases_revenue_eur": purchases_sql.VERIFIED_PAYMENTS,
    "stream_transfer_orders": streams_sql.ADDED_TARGET_ROWS,
    "stream_ledger_resets": streams_sql.ORDERS_AFTER_HOURLY_RUNS,
    "stream_reopened_orders": streams_sql.REOPENED_ORDERS,
    "stream_ingest_orders": streams_sql.MESSAGE_OUTCOMES,
    "stream_latest_rates": streams_sql.LATEST_QUOTES,
    "stream_daily_revenue": streams_sql.REVENUE_BY_DAY,
    "stream_overdue_orders": streams_sql.OVERDUE_ORDERS,
    "stream_purchases_delta": streams_sql.DUE_CHAINS,
}

MAIN_JOBS = {
    "append_order_batches",
    "insert_absent_orders",
    "transfer_orders",
    "transfer_orders_incremental",
    "stream_transfer_orders",
    "purchases_delta",
    "purchases_refresh",
    "purchases_deleted_rows",
}


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory) -> str:
    """Write a snapshot of the smallest sample tables plus the edge-case rows."""
    rows_by_table = {
        name: pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").to_pylist() + rows
        for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_snapshot(tmp_path_factory.mktemp("tables"), rows_by_table)


@pytest.fixture(scope="module")
def only_rates(spark, tmp_path_factory) -> str:
    """Write a snapshot with rates and currency catalogs but no orders or purchases."""
    table_names = ("rate_responses", "currency_responses", "fallback_rates")
    rows_by_table = {name: list(EDGE_CASE_ROWS[name]) for name in table_names}
    rows_by_table["fallback_rates"] += fallback(USD=2.0)
    return write_snapshot(tmp_path_factory.mktemp("tables"), rows_by_table)


@pytest.fixture(scope="module")
def colliding(spark, tmp_path_factory) -> str:
    """Write a snapshot of random tables with many tied values."""
    return write_snapshot(
        tmp_path_factory.mktemp("tables"), generate_colliding_tables(seed=1)
    )


def check(spark, name: str, folder: str) -> None:
    result = PLANS[name](spark, folder)
    plan = get_physical_plan(result)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )
    actual = result.toArrow()
    if name in REFERENCE_SQL_BY_JOB:
        assert_same_rows(actual, run_sql(REFERENCE_SQL_BY_JOB[name], folder))


@pytest.fixture(scope="class")
def checks(request, spark) -> Iterator[dict[str, Future]]:
    """Check the class's selected plans in a thread pool, submitting slow streaming plans first."""
    snapshot_dir = request.getfixturevalue(request.cls.snapshot)
    tests = [item for item in request.session.items if item.cls is request.cls]
    plan_names = [test.callspec.params["name"] for test in tests]
    plan_names.sort(key=lambda name: not name.startswith("stream"))
    with changed_settings(spark, request.cls.settings):
        pool = ThreadPoolExecutor(max_workers=4)
        yield {
            name: pool.submit(check, spark, name, snapshot_dir) for name in plan_names
        }
        pool.shutdown(cancel_futures=True)


class TestOnAwkwardRows:
    snapshot, settings = "tables", {}

    @pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
    def test_plan_matches_reference_sql(self, checks, name):
        checks[name].result()


def main_jobs_always(name: str):
    return pytest.param(name, marks=() if name in MAIN_JOBS else pytest.mark.exhaustive)


class TestOnThePathsForHugeTables:
    snapshot, settings = "tables", LARGE_SCALE_CONF

    @pytest.mark.parametrize("name", list(map(main_jobs_always, PLANS)))
    def test_plan_matches_reference_sql(self, checks, name):
        checks[name].result()


@pytest.mark.exhaustive
class TestOnRandomRows:
    snapshot, settings = "colliding", {}

    @pytest.mark.parametrize("name", PLANS)
    def test_plan_matches_reference_sql(self, checks, name):
        checks[name].result()


@pytest.mark.exhaustive
class TestOnEmptyTables:
    snapshot, settings = "only_rates", {}

    @pytest.mark.parametrize("name", PLANS)
    def test_plan_handles_empty_tables(self, checks, name):
        checks[name].result()
