"""Exchange rate selection and currency conversion.

Each currency uses its live rate, or the static fallback if the live rate is missing or zero. Codes
must match exactly. For unpriceable rows, the status gives the reason: ``no_rate`` if there is no
fallback either, ``zero_rate`` if the fallback is zero, and ``overflow`` if a result does not fit
its column type.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.errors import SettingsError
from centflow.functions.money import divide_to_cents, derive_rate_columns
from centflow.functions.times import from_epoch_seconds, instant, to_timestamp_literal
from centflow.operators.joins import lookup_join
from centflow.rates.responses import get_latest_responses, get_rates_as_of
from centflow.schemas import EUR, TIME
from centflow.sources.literals import create_literal_df

REJECTION_STATUSES = ("no_rate", "zero_rate", "overflow")

_LIVE_RATES_SCHEMA = "currency string, rate double"


@dataclass(frozen=True)
class PriceList:
    """Exchange rate lookup table for a run, covering every known currency.

    ``rates`` has one row per currency, with ``rate_source``, ``rate`` and ``rate_date``.
    ``at_most`` is an upper bound on its row count. ``quoted_as_zero`` lists the codes whose live
    rate was ignored because it was zero. If ``run_times`` is set, ``rates`` has rows for each
    ``run_at``, which becomes an additional join key.
    """

    rates: DataFrame
    at_most: int
    quoted_as_zero: tuple[str, ...] = ()
    run_times: tuple[datetime, ...] | None = None

    def convert(
        self, df: DataFrame, amount_col: str = "amount", currency_col: str = "currency"
    ) -> DataFrame:
        """Add ``status`` and, where priced, ``converted``, ``exchange_rate`` and ``rate_date``."""
        rates = with_rate_representations(self.rates).withColumnRenamed(
            "currency", currency_col
        )
        join_keys = (
            [currency_col] if self.run_times is None else [currency_col, "run_at"]
        )
        joined = lookup_join(df, rates, self.at_most, join_keys, "left")
        return apply_rate(joined, amount_col).selectExpr(
            *df.columns,
            "status",
            "converted",
            "if(converted IS NULL, NULL, exchange_rate) AS exchange_rate",
            "if(converted IS NULL, NULL, rate_date) AS rate_date",
        )


@dataclass(frozen=True)
class RateFeed:
    """Exchange rate sources: the raw API responses and the EUR-based fallback table.

    The optional ``history`` avoids reparsing the responses it contains and does not affect results.
    """

    responses: DataFrame
    fallback: DataFrame
    history: DataFrame | None = None

    def price_list(self, now: datetime, base: str = EUR) -> PriceList:
        """Build the price list for a run at ``now`` from the latest usable response and fallbacks.

        Raises ``NoUsableResponseError`` if no response is usable: fallback rates fill in for
        individual currencies but do not cover outages.
        """
        [latest] = get_latest_responses(self.responses, 1, base)
        quotes = {currency: rate for currency, rate in latest.rates.items() if rate}
        live = create_literal_df(
            self.responses.sparkSession, quotes.items(), _LIVE_RATES_SCHEMA
        ).selectExpr(
            "currency",
            "'live' AS rate_source",
            "rate",
            f"{to_timestamp_literal(now)} AS rate_date",
        )
        fallback = self.fallback_rates(base).filter(~F.col("currency").isin(*quotes))
        zero_rate_codes = tuple(
            currency for currency, rate in latest.rates.items() if rate == 0
        )
        return PriceList(
            live.union(fallback), len(quotes) + self.fallback_count, zero_rate_codes
        )

    def price_lists(self, run_times: Sequence[datetime], base: str = EUR) -> PriceList:
        """Build a price list with the rates as of each of ``run_times``, which must be ascending.

        Run times that precede the first usable response are omitted.
        """
        rates_by_run = get_rates_as_of(self.responses, run_times, base)
        quotes = [
            (ts, code, rate)
            for ts in rates_by_run
            for code, rate in rates_by_run[ts].items()
            if rate
        ]
        live = create_literal_df(
            self.responses.sparkSession, quotes, f"run_at {TIME}, {_LIVE_RATES_SCHEMA}"
        )
        live = live.selectExpr("*", "'live' AS rate_source", "run_at AS rate_date")
        run_at = F.explode(F.array(*map(instant, rates_by_run)).cast(f"array<{TIME}>"))
        fallback = self.fallback_rates(base).withColumn("run_at", run_at)
        rates = live.unionByName(
            fallback.join(live, ["run_at", "currency"], "left_anti")
        )
        return PriceList(
            rates,
            len(quotes) + len(rates_by_run) * self.fallback_count,
            (),
            tuple(rates_by_run),
        )

    def known_at(self, as_of: datetime) -> Self:
        """Return the feed filtered to responses fetched at or before ``as_of``."""
        return replace(
            self, responses=self.responses.filter(F.col("fetched_at") <= instant(as_of))
        )

    def only(self, response_id: int) -> Self:
        """Return the feed filtered to a single response, for pricing as of that response."""
        return replace(
            self, responses=self.responses.filter(F.col("response_id") == response_id)
        )

    @cached_property
    def fallback_count(self) -> int:
        """The number of fallback rates."""
        return self.fallback.count()

    def booked_at_fallback(self, target: DataFrame) -> DataFrame:
        """Return EUR target rows whose rate and rate date both match their currency's fallback."""
        fallback = with_rate_representations(self.fallback_rates()).selectExpr(
            "currency AS original_currency", "exchange_rate", "rate_date"
        )
        return lookup_join(
            target, fallback, self.fallback_count, fallback.columns, "left_semi"
        )

    def fallback_rates(self, base: str = EUR) -> DataFrame:
        """Return fallback rates in units per ``base``, with their as-of time as ``rate_date``."""
        rate = F.col("rate")
        if base != EUR:
            base_row = self.fallback.filter(
                (F.col("currency") == base) & (rate > 0)
            ).first()
            if base_row is None:
                raise SettingsError(f"the fallback rates give {base} no positive rate")
            rate = rate / base_row["rate"]
        return self.fallback.select(
            "currency",
            F.expr("if(rate = 0, 'zero_rate', 'fallback') AS rate_source"),
            rate.alias("rate"),
            from_epoch_seconds("as_of_epoch").alias("rate_date"),
        )


def with_rate_representations(rates: DataFrame) -> DataFrame:
    """Add the columns derived from ``rate`` that ``apply_rate`` requires."""
    return rates.withColumns(derive_rate_columns(F.col("rate")))


def apply_rate(
    joined: DataFrame, amount_col: str, stores_rate: bool = True
) -> DataFrame:
    """Add ``converted`` and ``status`` to rows joined to ``with_rate_representations`` output.

    If ``stores_rate`` is true, a rate too large for ``exchange_rate`` also counts as an overflow.
    """
    approx_divisor = F.col("rough_divisor")
    if stores_rate:
        approx_divisor = F.when(F.isnotnull("exchange_rate"), approx_divisor)
    converted = divide_to_cents(F.col(amount_col), F.col("divisor"), approx_divisor)
    status_expr = """
        CASE WHEN rate_source IS NULL THEN 'no_rate'
             WHEN converted IS NULL AND rate_source <> 'zero_rate' THEN 'overflow'
             ELSE rate_source
        END AS status
    """
    return joined.withColumn("converted", converted).selectExpr("*", status_expr)
