"""End-to-end CLI tests, each starting from an empty output directory."""

from pathlib import Path

import pytest

from centflow.cli import main
from centflow.sources.table import Table, read_any
from tests.building import (
    HOUR,
    MAY,
    collect_by_order,
    catalog,
    make_ledger_change,
    land,
    make_message,
    order,
    rates,
    make_mart_source_row,
)

ARG_PLACEHOLDERS = {
    "STORE": "--source OUT/source --target OUT/target",
    "RATES": "--rates IN/rate_responses.parquet --fallback IN/fallback_rates.parquet",
    "MART": "--mart OUT SOURCES",
    "SOURCES": "--orders IN/mart_orders.parquet"
    " --transactions IN/mart_transactions.parquet --verifications IN/mart_verifications.parquet",
}


@pytest.fixture
def run(spark, snapshot_of, tmp_path):
    """Return a CLI runner that expands uppercase placeholders into test arguments and paths."""
    snapshot = snapshot_of(
        source_orders=[order(9)],
        incoming_orders=[make_message(1, 1, 1), make_message(2, 1, 2, currency="usd")],
        rate_responses=[rates(1, MAY - HOUR, USD=10), rates(2)],
        currency_responses=[catalog(1, "EUR")],
        mart_orders=[make_mart_source_row(1)],
        mart_transactions=[make_mart_source_row(1, order_id=1)],
        mart_verifications=[make_mart_source_row(1, transaction_id=1)],
    )

    def run_command(command: str) -> int:
        for placeholder, value in (
            ARG_PLACEHOLDERS | {"IN": snapshot.folder, "OUT": tmp_path}
        ).items():
            command = command.replace(f" {placeholder}", f" {value}")
        return main(command.split(), spark)

    return run_command


def test_pipeline_loads_raw_messages_into_target(spark, run, tmp_path, capsys):
    assert (
        run("load-and-transfer STORE RATES --incoming IN/incoming_orders.parquet") == 0
    )
    assert run("transfer STORE RATES") == 1
    assert "no_rate: 1" in capsys.readouterr().err
    assert run("retry STORE RATES --now 2025-06-01T01:00") == 0
    land(tmp_path / "landing", "source_orders", [order(3)])
    assert run("stream-transfer STORE RATES --landing OUT/landing") == 0
    assert run("compact OUT/target/orders_eur") == 0
    target = Table.at(spark, f"{tmp_path}/target/orders_eur")
    assert collect_by_order(target.read(), "amount_eur") == {1: 5, 2: 5, 3: 5}
    assert [Path(folder).exists() for folder in target.unused_folders()] == [True] * 3


def test_generate_requires_init_and_prints_row_count(run, capsys):
    generate_command = (
        "generate STORE --catalog IN/currency_responses.parquet --batch-size 7"
    )
    assert [
        run(command)
        for command in (generate_command, "init STORE --monthly", generate_command)
    ] == [1, 0, 0]
    assert capsys.readouterr().out == "7\n"


def test_stale_mart_is_refreshed(spark, run, tmp_path, capsys):
    assert run("mart-rebuild MART --now 2025-01-01") == 0
    for output, mart in {
        "stale": "OUT/purchases",
        "new": "IN/purchases.parquet",
    }.items():
        assert run(f"mart-delta SOURCES --purchases {mart} --output OUT/{output}") == 0
        assert spark.read.parquet(f"{tmp_path}/{output}").count() == 1
    assert run("mart-refresh MART") == 0
    assert "orders_refreshed=1" in capsys.readouterr().out


def test_plan_writes_output_and_refuses_to_overwrite(spark, run, tmp_path):
    command = "plan convert_orders --tables IN --as-of 2025-05-01 --output OUT/priced"
    assert [run(command), run(command)] == [0, 1]
    assert collect_by_order(spark.read.parquet(f"{tmp_path}/priced"), "rate_date") == {
        9: MAY
    }


def test_backdated_run_ignores_later_rates(spark, run, tmp_path):
    as_of = "2025-04-30T23:59"
    assert (
        run(f"plan convert_orders --tables IN --as-of {as_of} --output OUT/priced") == 0
    )
    assert collect_by_order(spark.read.parquet(f"{tmp_path}/priced"), "amount_eur") == {
        9: 1
    }
    load_command = "load-and-transfer STORE RATES --incoming IN/incoming_orders.parquet"
    assert run(f"{load_command} --now {as_of}") == 0
    assert collect_by_order(
        read_any(spark, f"{tmp_path}/target/orders_eur"), "amount_eur"
    ) == {1: 1}


def test_orders_are_valued_at_order_date_from_stored_rate_history(spark, run, tmp_path):
    valuation_command = (
        "value-when-placed STORE RATES --history OUT/rates --output OUT/values"
    )
    assert (
        run("init STORE")
        == run("load STORE --incoming IN/incoming_orders.parquet")
        == 0
    )
    assert run(valuation_command) == 1
    assert (
        run("rate-history --rates IN/rate_responses.parquet --history OUT/rates") == 0
    )
    assert run(valuation_command) == 0
    valuations_df = spark.read.parquet(f"{tmp_path}/values")
    assert collect_by_order(valuations_df, "status", "amount_eur") == {
        1: ("live", 5),
        2: ("no_rate", None),
    }


def test_streams_ledger_changes_and_archives_processed_orders(spark, run, tmp_path):
    parked_and_reset = [
        make_ledger_change(1, 1, MAY, None),
        make_ledger_change(2, 1, MAY, False),
    ]
    land(tmp_path / "changes", "ledger_changes", parked_and_reset)
    commands = [
        "init STORE",
        "load STORE --incoming IN/incoming_orders.parquet --now 2025-04-01",
        "stream-ledger STORE RATES --changes OUT/changes",
        "stream-reopened --changes OUT/changes --orders OUT/source/source_orders"
        " --ledger IN/orders_processed.parquet --location OUT/watch",
        "repair-rate-dates STORE RATES",
        "archive STORE --before 2025-05-01",
        "compact-store STORE",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert collect_by_order(
        read_any(spark, f"{tmp_path}/watch/reopened_orders"), "reopenings"
    ) == {1: 1}
    archive_df = read_any(spark, f"{tmp_path}/source/archived_orders")
    assert collect_by_order(archive_df, "processed_at") == {1: MAY + HOUR}


def test_missing_argument_exits_before_any_write(run, tmp_path):
    with pytest.raises(SystemExit):
        run("load-and-transfer STORE RATES")
    assert not list(tmp_path.iterdir())
