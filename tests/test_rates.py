"""Tests for parsing rate service responses and selecting each order's exchange rate."""

from dataclasses import replace
from decimal import Decimal

import pytest

from centflow.errors import NoUsableResponseError, SettingsError
from centflow.rates.catalog import get_current_codes
from centflow.rates.history import RATE_HISTORY, price_at_order_date, write_rate_history
from centflow.rates.responses import UNUSABLE_RESPONSES, get_latest_responses
from centflow.sources.table import Table
from tests.building import (
    FALLBACK_TIME,
    HOUR,
    MAY,
    NOW,
    Stopped,
    collect_by_order,
    catalog,
    fallback,
    order,
    get_physical_plan,
    rates,
    make_response,
    collect_sorted,
)

# Synthetic, deliberately invalid responses.
FAILED_RESPONSES = {
    "no_answer": make_response(11, None, status=None),
    "error_status": rates(12) | {"http_status": 500},
    "bad_json": make_response(13, '{"rates": {"EUR": 1'),
    "no_rates": make_response(14, '{"error": true}'),
    "no_base_rate": rates(15, EUR=0),
}


def test_unusable_responses_are_quarantined_with_reason(spark, snapshot_of):
    valid_response = rates(1, EUR=0.5, NIL=0, TXT="n/a", OFF=None)
    snapshot = snapshot_of(rate_responses=[valid_response, *FAILED_RESPONSES.values()])
    history = write_rate_history(
        snapshot.read("rate_responses"), snapshot.new_location()
    )
    assert collect_sorted(history.read(), "currency", "eur_rate") == [
        ("EUR", 1),
        ("NIL", 0),
        ("USD", 4),
    ]
    quarantined_df = Table(spark, history.location, UNUSABLE_RESPONSES).read()
    assert collect_sorted(quarantined_df, "response_id", "reason") == list(
        enumerate(FAILED_RESPONSES, 11)
    )


def test_history_stores_each_response_exactly_once_after_retry(
    snapshot_of, stop_before_writing
):
    snapshot = snapshot_of(
        rate_responses=[rates(1), rates(2), FAILED_RESPONSES["bad_json"]]
    )
    responses = snapshot.read("rate_responses")
    location = snapshot.new_location()
    initial_history = write_rate_history(responses.filter("response_id = 1"), location)
    stop_before_writing(RATE_HISTORY.name)
    with pytest.raises(Stopped):
        write_rate_history(responses, location)
    history = write_rate_history(responses, location)
    assert collect_sorted(history.read(), "response_id") == [(1,), (1,), (2,), (2,)]
    assert collect_sorted(
        history.written_since(initial_history.version), "response_id"
    ) == [(2,), (2,)]
    assert Table(snapshot.spark, location, UNUSABLE_RESPONSES).read().count() == 1


def test_pricing_parses_only_responses_missing_from_history(snapshot_of):
    stored_responses = [
        rates(1, MAY, USD=2),
        rates(2, MAY + HOUR, USD=0),
        rates(4, MAY + 3 * HOUR, USD=10),
    ]
    null_body_responses = [response | {"body": None} for response in stored_responses]
    snapshot = snapshot_of(
        source_orders=[order(n, order_date=MAY + n * HOUR) for n in range(4)],
        rate_responses=[*null_body_responses, rates(3, MAY + 2 * HOUR, USD=5)],
    )
    responses_df = snapshot_of(rate_responses=stored_responses).read("rate_responses")
    history = write_rate_history(responses_df, snapshot.new_location()).read()
    feed = replace(snapshot.rate_feed(), history=history).known_at(MAY + 2 * HOUR)
    priced_df = price_at_order_date(snapshot.read("source_orders"), feed)
    expected = {0: (1, 5), 1: (1, 5), 2: (3, 2), 3: (3, 2)}
    assert collect_by_order(priced_df, "response_id", "amount_eur") == expected


@pytest.mark.parametrize(
    "ending", [',"x":1', ',"whole":true}', ',"0"]', "]", ",", "{}"]
)
def test_json_body_with_trailing_content_is_rejected(snapshot_of, ending):
    def corrupt_body(response: dict) -> dict:
        return response | {"body": response["body"] + ending}

    snapshot = snapshot_of(
        rate_responses=[rates(1), corrupt_body(rates(2, USD=100))],
        currency_responses=[catalog(1, "USD"), corrupt_body(catalog(2, "BAD"))],
    )
    assert get_latest_responses(snapshot.read("rate_responses"), 2) == [
        (1, {"EUR": 1, "USD": 2})
    ]
    assert get_current_codes(snapshot.read("currency_responses")) == ["USD"]


def test_finds_latest_valid_response_before_long_outage(snapshot_of):
    failed_responses = [make_response(n, None, NOW, status=500) for n in range(10, 400)]
    responses = snapshot_of(
        rate_responses=[rates(1), rates(2), *failed_responses]
    ).read("rate_responses")
    assert [row.response_id for row in get_latest_responses(responses, 1)] == [2]


def test_each_order_gets_its_own_rate_and_rate_date(snapshot_of):
    codes = ["OLD", "USD", "NIL", "ZER", "usd", "LOW"]
    snapshot = snapshot_of(
        source_orders=[order(n, "100.00", code) for n, code in enumerate(codes)]
        + [order(6, "2000.00", "LOW")],
        rate_responses=[
            rates(1, OLD=9),
            rates(2, NIL=0, LOW=0.0000125),
            rates(3, NOW, EUR=None),
        ],
        fallback_rates=fallback(OLD=4.0, USD=9.0, NIL=5.0, ZER=0.0),
    )
    priced_df = (
        snapshot.rate_feed().price_list(NOW).convert(snapshot.read("source_orders"))
    )
    assert collect_by_order(
        priced_df, "status", "converted", "exchange_rate", "rate_date"
    ) == {
        0: ("fallback", 25, 4, FALLBACK_TIME),
        1: ("live", 50, 2, NOW),
        2: ("fallback", 20, 5, FALLBACK_TIME),
        3: ("zero_rate", None, None, None),
        4: ("no_rate", None, None, None),
        5: ("live", 8_000_000, Decimal("0.000013"), NOW),
        6: ("overflow", None, None, None),
    }


def test_pricing_does_not_shuffle_orders(snapshot_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    snapshot = snapshot_of(source_orders=[order(1)], rate_responses=[rates()])
    priced_df = (
        snapshot.rate_feed().price_list(NOW).convert(snapshot.read("source_orders"))
    )
    plan = get_physical_plan(priced_df.select("converted"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "customer_email" not in plan


def test_no_usable_response_raises_despite_fallback_rates(snapshot_of):
    failed_responses = list(FAILED_RESPONSES.values())
    snapshot = snapshot_of(
        rate_responses=failed_responses, fallback_rates=fallback(USD=2.0)
    )
    with pytest.raises(NoUsableResponseError):
        snapshot.rate_feed().price_list(NOW)


@pytest.mark.parametrize("static", [{}, {"USD": 0.0}])
def test_non_eur_base_currency_requires_positive_fallback_rate(snapshot_of, static):
    snapshot = snapshot_of(rate_responses=[rates()], fallback_rates=fallback(**static))
    with pytest.raises(SettingsError):
        snapshot.rate_feed().price_list(NOW, "USD")


def test_current_codes_come_from_latest_valid_catalog(snapshot_of):
    failed_responses = [catalog(3), catalog(4, "error") | {"http_status": 429}]
    responses = [catalog(2, "USD", "EUR"), catalog(1, "OLD"), *failed_responses]
    responses_df = snapshot_of(currency_responses=responses).read("currency_responses")
    assert get_current_codes(responses_df) == ["EUR", "USD"]
    with pytest.raises(NoUsableResponseError):
        get_current_codes(responses_df.filter("response_id > 2"))
