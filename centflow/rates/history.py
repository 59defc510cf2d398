"""Exchange rate history and point-in-time order pricing.

Orders are matched to quotes with an interval join, so they are never sorted or grouped by currency.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centflow.functions.money import TOTAL_TYPE, total
from centflow.functions.times import truncate_to_day, epoch_micros, instant
from centflow.operators.intervals import interval_join
from centflow.operators.joins import NO_HOT_KEYS, lookup_join
from centflow.operators.sequences import with_position_and_neighbours
from centflow.rates.pricing import RateFeed, apply_rate, with_rate_representations
from centflow.rates.responses import (
    UNUSABLE_RESPONSES,
    extract_quotes,
    get_rebased_rates,
    get_unusable_responses,
)
from centflow.schemas import EUR, TIME, TableSpec, plain_fields
from centflow.session import get_hot_key_threshold
from centflow.sources.scratch import scratch_scope, stage
from centflow.sources.table import Table

RATE_HISTORY = TableSpec(
    "rate_history",
    key=("response_id", "currency"),
    fields=plain_fields(
        response_id="bigint",
        currency="string",
        fetched_at=TIME,
        quoted_rate="double",
        eur_rate="double",
    ),
)

DAILY_RATES = TableSpec(
    "daily_rates",
    key=("currency", "rate_day"),
    fields=plain_fields(
        currency="string",
        rate_day="date",
        quotes="bigint",
        open_rate="double",
        high_rate="double",
        low_rate="double",
        close_rate="double",
    ),
)

_ROLLING_MEDIAN_QUOTES = 5
_QUOTES_PER_BLOCK = 1000


def write_rate_history(responses: DataFrame, location: str) -> Table:
    """Append EUR rates to the history and log unusable responses with their rejection reason.

    Only responses missing from both tables are parsed and appended, so the job is idempotent and
    can run after every poll or be retried after a failure.
    """
    quarantine = Table(responses.sparkSession, location, UNUSABLE_RESPONSES).create()
    history = Table(responses.sparkSession, location, RATE_HISTORY).create()
    new_responses = _get_unparsed_responses(responses, history.read()).join(
        quarantine.read(), "response_id", "left_anti"
    )
    quarantine.append(get_unusable_responses(new_responses))
    history.append(
        get_rebased_rates(new_responses).withColumnRenamed("rate", "eur_rate")
    )
    return history


@scratch_scope()
def write_daily_rates(responses: DataFrame, location: str) -> Table:
    """Write each currency's daily open, high, low and close rates since its first quote.

    Days without quotes are forward-filled with the last close, so a join by day always finds a rate.
    """
    sort_key = F.struct("fetched_at", "response_id")
    by_day = extract_quotes(responses).groupBy(
        "currency", truncate_to_day("fetched_at").alias("quoted_day")
    )
    daily_ohlc = stage(
        by_day.agg(
            F.count("*").alias("quotes"),
            F.min_by("rate", sort_key).alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            F.max_by("rate", sort_key).alias("close_rate"),
        ),
        last_day=F.max("quoted_day"),
    )
    next_quoted_day = F.lead("quoted_day").over(
        Window.partitionBy("currency").orderBy("quoted_day")
    )
    fill_until = F.coalesce(
        F.date_sub(next_quoted_day, 1), F.lit(daily_ohlc.metrics["last_day"])
    )
    days = daily_ohlc.rows.withColumn("until", fill_until).selectExpr(
        "*", "explode(sequence(quoted_day, until)) AS rate_day"
    )
    fill_exprs = dict.fromkeys(["open_rate", "high_rate", "low_rate"], "close_rate") | {
        "quotes": "0"
    }
    filled_cols = {
        name: F.expr(f"if(rate_day = quoted_day, {name}, {fill_expr})")
        for name, fill_expr in fill_exprs.items()
    }
    table = Table(responses.sparkSession, location, DAILY_RATES)
    table.replace(days.withColumns(filled_cols))
    return table


def join_quotes_as_of(
    df: DataFrame, time_col: str, feed: RateFeed, how: str
) -> DataFrame:
    """As-of join each row to its currency's latest quote at or before ``time_col``.

    The result includes the rate columns required by ``apply_rate``.
    """
    periods = _get_quote_periods(feed.responses, feed.history)
    periods = with_rate_representations(periods).withColumn(
        "rate_source", F.lit("live")
    )
    start = epoch_micros("fetched_at")
    end = epoch_micros("replaced_at")
    joined = interval_join(
        df, epoch_micros(time_col), periods, start, end, ["currency"], how
    )
    return joined.drop("position", "replaced_at")


def get_stored_rate_periods(feed: RateFeed) -> DataFrame:
    """Return each quote with its ``exchange_rate`` rounded to six decimal places.

    ``quoted_again_at`` is the next time the currency was quoted at the same rounded rate.
    """
    key_cols = ["currency", "exchange_rate"]
    order_cols = ["fetched_at", "response_id"]
    quotes = _get_eur_quotes(feed.responses, feed.history)
    rounded = stage(
        with_rate_representations(quotes).select(*key_cols, *order_cols)
    ).rows
    return with_position_and_neighbours(
        rounded, key_cols, order_cols, after={"quoted_again_at": "fetched_at"}
    )


def price_at_order_date(orders: DataFrame, feed: RateFeed) -> DataFrame:
    """Convert each order using the quote as of its ``order_date``, or the fallback if none exists."""
    with_quotes = join_quotes_as_of(orders, "order_date", feed, "left")
    rate_cols = ["rate_source", "divisor", "rough_divisor"]
    fallback = with_rate_representations(feed.fallback_rates())
    fallback = fallback.select("currency", F.struct(*rate_cols).alias("fallback"))
    joined = lookup_join(
        with_quotes, fallback, feed.fallback_count, ["currency"], "left"
    )
    resolved_cols = {
        name: F.expr(f"if(response_id IS NULL, fallback.{name}, {name})")
        for name in rate_cols
    }
    priced = apply_rate(joined.withColumns(resolved_cols), "amount", stores_rate=False)
    return priced.selectExpr(
        "order_id", "status", "response_id", "converted AS amount_eur"
    )


def find_feed_gaps(
    responses: DataFrame,
    orders: DataFrame,
    now: datetime,
    tolerance: timedelta = timedelta(minutes=90),
) -> DataFrame:
    """Find gaps longer than ``tolerance`` in each currency's quotes, up to ``now``.

    Each gap includes counts of the failed requests and that currency's orders strictly within it.
    """
    periods = _get_quote_periods(
        responses.filter(F.col("fetched_at") < instant(now))
    ).select(
        "currency",
        F.col("fetched_at").alias("gap_start"),
        F.coalesce("replaced_at", instant(now)).alias("gap_end"),
    )
    gaps = stage(
        periods.filter(F.col("gap_end") - F.col("gap_start") > F.lit(tolerance))
    ).rows
    start = epoch_micros("gap_start") + 1
    end = epoch_micros("gap_end")

    def count_per_gap(
        events: DataFrame, time_col: str, join_keys: list[str], count_col: str
    ) -> DataFrame:
        intervals = gaps.select(*join_keys, "gap_start", "gap_end").distinct()
        matched = interval_join(
            events.select(*join_keys, time_col),
            epoch_micros(time_col),
            intervals,
            start,
            end,
            join_keys,
        )
        return matched.groupBy(intervals.columns).agg(F.count("*").alias(count_col))

    failure_counts = count_per_gap(
        get_unusable_responses(responses), "fetched_at", [], "failed_requests"
    )
    order_counts = count_per_gap(orders, "created_at", ["currency"], "orders_affected")
    with_failures = gaps.join(failure_counts, ["gap_start", "gap_end"], "left")
    return with_failures.join(order_counts, gaps.columns, "left").fillna(0)


def find_rate_jumps(
    responses: DataFrame, target: DataFrame, tolerance: float = 0.2
) -> DataFrame:
    """Find quotes whose relative deviation from the median of the prior five exceeds ``tolerance``.

    Each outlier includes the count and EUR total of the orders booked while it was in effect.
    """
    with_median = _with_rolling_median_rate(_get_quote_periods(responses))
    is_outlier = F.expr("abs(rate - usual_rate)") > F.col("usual_rate") * tolerance
    outliers = stage(with_median.filter(is_outlier)).rows
    orders = target.selectExpr(
        "original_currency AS currency", "rate_date", "amount_eur"
    )
    start = epoch_micros("fetched_at")
    end = epoch_micros("replaced_at")
    affected = interval_join(
        orders, epoch_micros("rate_date"), outliers, start, end, ["currency"]
    )
    totals = affected.groupBy("currency", "response_id").agg(
        F.count("*").alias("orders"), total("amount_eur").alias("eur")
    )
    return outliers.join(totals, ["currency", "response_id"], "left").selectExpr(
        "currency",
        "response_id",
        "fetched_at",
        "rate AS eur_rate",
        "usual_rate",
        "coalesce(orders, 0) AS booked_orders",
        f"CAST(coalesce(eur, 0) AS {TOTAL_TYPE}) AS booked_eur",
    )


def _get_unparsed_responses(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Return responses missing from ``history``, which has exactly one EUR row per response."""
    return responses.join(
        history.filter(F.col("currency") == EUR), "response_id", "left_anti"
    )


def _get_eur_quotes(responses: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return the responses' EUR quotes, reusing parsed rows from ``history`` where available."""
    if history is None:
        return extract_quotes(responses)
    parsed = extract_quotes(_get_unparsed_responses(responses, history))
    stored = history.filter("quoted_rate > 0").join(
        responses, "response_id", "left_semi"
    )
    return parsed.unionByName(
        stored.withColumnRenamed("eur_rate", "rate").drop("quoted_rate")
    )


def _get_quote_periods(
    responses: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return each quote with its ``position`` within its currency and its ``replaced_at`` time."""
    # A currency has at most one quote per response, so the response count can rule out hot keys
    # without any parsing.
    hot_keys = (
        NO_HOT_KEYS
        if responses.count() < get_hot_key_threshold(responses.sparkSession)
        else None
    )
    order_cols = ["fetched_at", "response_id"]
    lead_cols = {"replaced_at": "fetched_at"}
    return with_position_and_neighbours(
        _get_eur_quotes(responses, history),
        ["currency"],
        order_cols,
        after=lead_cols,
        hot=hot_keys,
    )


def _with_rolling_median_rate(periods: DataFrame) -> DataFrame:
    """Add the rolling median of preceding quotes, partitioning the window by overlapping blocks."""
    lookback = _ROLLING_MEDIAN_QUOTES
    block_size = _QUOTES_PER_BLOCK
    blocks = F.expr(
        f"explode(sequence(position div {block_size}, (position + {lookback}) div {block_size}))"
    )
    window = Window.partitionBy("currency", "block").orderBy("position")
    lagged_rates = [
        F.lag("rate", offset).over(window) for offset in range(1, lookback + 1)
    ]
    median = F.when(
        lagged_rates[-1].isNotNull(),
        F.sort_array(F.array(*lagged_rates))[lookback // 2],
    )
    with_median = periods.withColumn("block", blocks).withColumn("usual_rate", median)
    return with_median.filter(f"block = position div {block_size}").drop("block")
