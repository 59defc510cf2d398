"""Test Spark column expressions against exact arithmetic in Python."""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from centflow.functions import money, times
from centflow.functions.json_text import as_number, as_text, parse_document
from centflow.functions.text import normalize_email, normalize_currency_code
from centflow.sources.literals import create_literal_df

MAX_AMOUNT = Decimal("99999999.99")
AMOUNT_RATE_STRATEGY = st.tuples(
    st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2), st.floats(-1e12, 1e12)
)


def round_half_away_from_zero(value: Fraction) -> int:
    return (-1 if value < 0 else 1) * math.floor(abs(value) + Fraction(1, 2))


def compute_exact_quotient(amount: Decimal, rate: float) -> Decimal | None:
    divisor = Fraction(round_half_away_from_zero(Fraction(repr(rate)) * 10**18), 10**18)
    if divisor == 0:
        return None
    result = Decimal(round_half_away_from_zero(Fraction(amount) * 100 / divisor)) / 100
    return result if abs(result) <= MAX_AMOUNT else None


def convert(spark, cases: list[tuple[Decimal, float]]) -> list[Decimal | None]:
    """Convert amounts in Spark and assert that the capacity check predicts each overflow."""
    df = create_literal_df(spark, cases, "amount decimal(10,2), rate double").coalesce(
        1
    )
    df = df.withColumns(money.derive_rate_columns(F.col("rate")))
    results = df.select(
        money.divide_to_cents(df.amount, df.divisor, df.rough_divisor),
        money.divisor_capacity(df.divisor) >= money.required_capacity(df.amount),
    ).collect()
    assert all(
        (converted is not None) == has_capacity for converted, has_capacity in results
    )
    return [converted for converted, _ in results]


def test_conversions_match_known_values(spark):
    expected = {
        ("1.00", 8.0): "0.13",
        ("-1.00", 8.0): "-0.13",
        ("1.00", -8.0): "-0.13",
        ("1.02", 0.8): "1.28",
        ("1.02", 0.8000000000000002): "1.27",
        ("1.00", 5e6): "0.00",
        ("1.00", 1e300): "0.00",
        ("100.00", 0.0000125): "8000000.00",
        ("99999999.99", 1.0): "99999999.99",
        ("1000.00", 0.00001): None,
        ("1.00", 0.0): None,
        ("1.00", 1e-300): None,
    }
    cases = [(Decimal(amount), rate) for amount, rate in expected]
    assert convert(spark, cases) == [
        result and Decimal(result) for result in expected.values()
    ]


def test_quotients_near_half_cent_boundary_round_correctly(spark):
    rng = random.Random(1)
    cases = []
    for _ in range(3000):
        cents = rng.randint(1, 10 ** rng.randint(1, 10) - 1)
        result_cents = rng.choice(
            [rng.randint(0, 10 ** rng.randint(1, 10)), 9_999_999_999]
        )
        tie_rate = cents / (result_cents + 0.5)
        for rate in (
            math.nextafter(tie_rate, 0),
            tie_rate,
            math.nextafter(tie_rate, math.inf),
        ):
            cases.append((Decimal(cents * rng.choice([1, -1])) / 100, rate))
    assert convert(spark, cases) == [compute_exact_quotient(*case) for case in cases]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(AMOUNT_RATE_STRATEGY, max_size=40))
def test_arbitrary_quotients_match_exact_arithmetic(spark, cases):
    assert convert(spark, cases) == [compute_exact_quotient(*case) for case in cases]


def test_time_arithmetic_ignores_session_timezone(frame):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999999)
    df = frame(
        "time timestamp_ntz, seconds bigint",
        [(dst_gap_time, 1741487400), (pre_epoch_time, -1)],
    )
    micros = times.epoch_micros("time")
    hour = times.period_number(micros, times.MICROS_PER_HOUR)
    assert df.select(micros, hour, times.from_epoch_seconds("seconds")).collect() == [
        (1741487400_000001, 483746, dst_gap_time.replace(microsecond=0)),
        (-1, -1, pre_epoch_time.replace(microsecond=0)),
    ]


def test_timezone_aware_datetime_is_converted_to_utc():
    noon = datetime(2025, 6, 1, 12, tzinfo=UTC).astimezone(timezone(timedelta(hours=2)))
    assert times.to_timestamp_literal(noon) == "TIMESTAMP_NTZ '2025-06-01 12:00:00'"


def test_parse_document_requires_single_complete_json_value(frame):
    # These payloads are synthetic and intentionally invalid.
    invalid_payloads = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": NaN}',
        "[1]",
        "",
        None,
    ]
    df = frame(
        "text string", [(text,) for text in [' {\n"a": 1}\n', *invalid_payloads]]
    )
    keys_df = df.select(
        F.map_keys(parse_document(F.col("text"), "map<string, variant>"))
    )
    assert [row[0] for row in keys_df.collect()] == [["a"]] + [None] * len(
        invalid_payloads
    )


def test_json_values_keep_their_type(frame):
    values = ["4", "0.25", "1e-6", '"1.5"', '"D\\u00f6"', "true", "null", "[1]"]
    value = F.parse_json("text")
    df = frame("text string", [(text,) for text in values])
    numbers, texts = zip(*df.select(as_number(value), as_text(value)).collect())
    assert numbers == (4.0, 0.25, 1e-6, None, None, None, None, None)
    assert texts == (None, None, None, "1.5", "Dö", None, None, None)


def test_normalizes_emails_and_currency_codes(frame):
    df = frame("text string", [(" É@X.Test ",), ("uſd",), ("\tus",)])
    assert df.select(
        normalize_email("text"), normalize_currency_code("text")
    ).collect() == [
        ("é@x.test", "É@X.TEST"),
        ("uſd", "UſD"),
        ("\tus", "\tUS"),
    ]
