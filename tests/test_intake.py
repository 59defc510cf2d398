"""Tests for loading raw messages and synthetic orders into the source table."""

import math
import re
from collections import Counter
from datetime import timedelta
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from centflow.errors import ConstraintError, SettingsError
from centflow.functions.times import instant
from centflow.orders.end_to_end import load_and_transfer
from centflow.orders.generation import OrderGenerator, generate_batch
from centflow.plans.loading import generate_orders
from centflow.plans.streams import stream_generate_orders
from centflow.schemas import SOURCE
from tests.building import (
    HOUR,
    MAY,
    NOW,
    catalog,
    make_message,
    order,
    order_id,
    collect_sorted,
)

# These messages are synthetic; messages 4 and 7 are intentionally invalid.
MESSAGES = [
    make_message(1, 1, 2, amount=1.005, order_id=order_id(2).upper()),
    make_message(1, 1, 2, amount=1.005, order_id=order_id(2).upper()),
    make_message(2, 2, 2, amount=9.0),
    make_message(3, 2, 3),
    make_message(4, 3, 4, amount=math.nan, currency="EURO"),
    make_message(5, 4, 4, amount=4.0),
    make_message(6, 5, 1, amount=6.0),
    make_message(7, 6, 5, order_id=None),
    make_message(8, 7, 3, amount=8.0),
]


@pytest.fixture
def snapshot(snapshot_of):
    return snapshot_of(
        source_orders=[order(1)],
        incoming_orders=MESSAGES,
        currency_responses=[catalog(1, "EURO"), catalog(2, "AAA", "BBB", "CCC")],
    )


def test_missing_setting_raises_before_any_table_is_created(snapshot):
    store = snapshot.empty_store()
    with pytest.raises(SettingsError, match="feed"):
        load_and_transfer(store, snapshot.read("incoming_orders"), None, NOW)
    assert store.beside_source(SOURCE).version == 0


def test_generated_orders_are_valid_and_uniform(snapshot):
    size = 20_000
    source = snapshot.store_copy().source()
    assert (
        generate_batch(
            source, snapshot.read("currency_responses"), OrderGenerator(size), NOW
        )
        == size
    )
    orders = source.written_since(1).collect()

    assert len({row.order_id for row in orders}) == size
    for row in orders:
        assert (str(UUID(row.order_id)), UUID(row.order_id).version) == (
            row.order_id,
            4,
        )
        assert re.fullmatch(
            r"[a-z]+\.[a-z]+\d+@example\.(com|net|org)", row.customer_email
        )
        assert 1 <= row.amount <= 1000 and row.created_at == NOW

    age_currency_counts = Counter(
        ((NOW - row.order_date).days, row.currency) for row in orders
    )
    assert set(age_currency_counts) == {
        (days, code) for days in range(8) for code in ("AAA", "BBB", "CCC")
    }
    assert all(
        abs(count - size / 24) < 6 * math.sqrt(size / 24)
        for count in age_currency_counts.values()
    )
    tolerance = 6 / math.sqrt(12 * size)
    mean_amount = sum(float(row.amount) for row in orders) / size
    mean_seconds = sum((NOW - row.order_date).seconds for row in orders) / size
    assert abs(mean_amount - 500.5) < 999 * tolerance
    assert abs(mean_seconds - 43_199.5) < 86_400 * tolerance


def test_generation_depends_on_seed_but_not_partitioning(spark):
    def generate_rows(seed: int, num_partitions: int) -> list:
        ids_df = spark.range(50, numPartitions=num_partitions)
        ids_df = ids_df.withColumns(
            {"created_at": instant(NOW), "codes": F.lit(["AAA", "BBB"])}
        )
        orders_df = OrderGenerator(50, max_age_days=0, seed=seed).orders(ids_df, ["id"])
        return collect_sorted(
            orders_df, "order_date", "order_id", "customer_email", "amount", "currency"
        )

    assert (
        generate_rows(1, num_partitions=1)
        == generate_rows(1, num_partitions=7)
        != generate_rows(2, num_partitions=1)
    )
    assert NOW - generate_rows(1, num_partitions=1)[0][0] < timedelta(days=1)


def test_generation_plans_derive_batch_size_from_source_row_count(spark, snapshot_of):
    failed_response = catalog(2, "error") | {"http_status": 500}
    snapshot = snapshot_of(
        source_orders=[order(number) for number in range(401)],
        currency_responses=[
            catalog(1, "AAA"),
            failed_response,
            catalog(3, "", at=MAY + HOUR),
            catalog(4),
        ],
    )
    batch_df = generate_orders(spark, snapshot.folder)
    assert collect_sorted(batch_df, "currency", "created_at") == [("", NOW)] * 401
    streamed_df = stream_generate_orders(spark, snapshot.folder)
    assert (
        collect_sorted(streamed_df, "response_id", "currency")
        == [(1, "AAA")] * 2 + [(3, "")] * 2
    )


def test_batch_generation_is_idempotent_and_atomic(snapshot):
    source = snapshot.store_copy().source()
    responses_df = snapshot.read("currency_responses")
    times = (NOW, NOW, NOW + HOUR)
    assert [
        generate_batch(source, responses_df, OrderGenerator(5), time) for time in times
    ] == [5, 0, 5]
    with pytest.raises(ConstraintError, match="existing_key: 5"):
        generate_batch(source, responses_df, OrderGenerator(6), NOW)
    with pytest.raises(ConstraintError, match="invalid: 5"):
        generate_batch(
            source, responses_df.filter("response_id = 1"), OrderGenerator(5), MAY
        )
    assert source.read().count() == 11
