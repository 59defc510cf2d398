"""Parse and validate raw exchange rate API responses.

The API quotes every currency against a reference currency that it chooses. A response is usable if
its status is 200 and its body is a complete JSON object whose ``rates`` include a positive rate for
our base currency. Dividing by that rate rebases each entry to units per unit of the base currency.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from centflow.errors import NoUsableResponseError
from centflow.functions.json_text import as_number, parse_document
from centflow.functions.times import instant
from centflow.schemas import EUR, TIME, TableSpec, plain_fields

RATES_SCHEMA = "struct<rates: map<string, variant>>"

UNUSABLE_RESPONSES = TableSpec(
    "unusable_rate_responses",
    key=("response_id",),
    fields=plain_fields(
        response_id="bigint",
        fetched_at=TIME,
        http_status="int",
        body="string",
        reason="string",
    ),
)

_INITIAL_PARSE_LIMIT = 100

_UNUSABLE_REASON_EXPR = """
    CASE WHEN http_status IS NULL THEN 'no_answer'
         WHEN http_status <> 200 THEN 'error_status'
         WHEN document IS NULL THEN 'bad_json'
         WHEN document.rates IS NULL THEN 'no_rates'
         WHEN base_rate IS NULL OR base_rate <= 0 THEN 'no_base_rate'
    END AS reason
"""


def validate_responses(responses: DataFrame, base: str = EUR) -> DataFrame:
    """Add the parsed ``rates``, the ``base_rate`` and, for unusable responses, the ``reason``."""
    # Filters cannot be pushed through the explode, so each body is parsed only once.
    parsed = F.explode(F.array(parse_document(F.col("body"), RATES_SCHEMA)))
    documents = responses.withColumn("document", parsed)
    with_base_rate = documents.withColumn(
        "base_rate", as_number(F.col("document.rates")[base])
    )
    return with_base_rate.selectExpr(
        *responses.columns,
        "document.rates AS rates",
        "base_rate",
        _UNUSABLE_REASON_EXPR,
    )


def get_usable_responses(responses: DataFrame, base: str = EUR) -> DataFrame:
    """Return the responses that pass validation."""
    return validate_responses(responses, base).filter("reason IS NULL")


def get_unusable_responses(responses: DataFrame, base: str = EUR) -> DataFrame:
    """Return the responses that fail validation, each with its rejection ``reason``."""
    unusable = validate_responses(responses, base).filter("reason IS NOT NULL")
    return unusable.select(UNUSABLE_RESPONSES.columns)


def get_latest_responses(
    responses: DataFrame, count: int, base: str = EUR
) -> list[Row]:
    """Return up to ``count`` of the latest usable responses, newest first.

    Each row has a ``response_id`` and rebased ``rates`` by code, with None for non-numeric values.
    Only the newest bodies are parsed, unless an outage has left too few of them usable.
    Raises ``NoUsableResponseError`` if no response is usable.
    """
    newest_first = F.desc("fetched_at"), F.desc("response_id")

    def collect_latest(candidates: DataFrame) -> list[Row]:
        latest = (
            get_usable_responses(candidates, base).orderBy(*newest_first).limit(count)
        )
        return latest.select("response_id", _rebased_map().alias("rates")).collect()

    latest_rows = collect_latest(
        responses.orderBy(*newest_first).limit(_INITIAL_PARSE_LIMIT)
    )
    if len(latest_rows) < count:
        latest_rows = collect_latest(responses)
    if not latest_rows:
        raise NoUsableResponseError(f"no rate response gives {base} a positive rate")
    return latest_rows


def get_rates_as_of(
    responses: DataFrame, timestamps: Sequence[datetime], base: str = EUR
) -> dict[datetime, dict[str, float | None]]:
    """Map each timestamp to the rates of the latest usable response fetched at or before it.

    ``timestamps`` must be ascending. Timestamps with no such response are omitted.
    """
    fetched_by_start = F.col("fetched_at") <= instant(timestamps[0])
    try:
        current_rates = get_latest_responses(
            responses.filter(fetched_by_start), 1, base
        )[0].rates
    except NoUsableResponseError:
        current_rates = None
    prior_timestamps = F.filter(
        F.array(*map(instant, timestamps)), lambda ts: ts < F.col("fetched_at")
    )
    in_range = responses.filter(
        ~fetched_by_start & (F.col("fetched_at") <= instant(timestamps[-1]))
    )
    latest_rates = F.max_by(_rebased_map(), F.struct("fetched_at", "response_id"))
    updates_by_index = dict(
        get_usable_responses(in_range, base)
        .groupBy(F.size(prior_timestamps))
        .agg(latest_rates)
        .collect()
    )
    return {
        ts: current_rates
        for i, ts in enumerate(timestamps)
        if (current_rates := updates_by_index.get(i, current_rates))
    }


def get_rebased_rates(responses: DataFrame, base: str = EUR) -> DataFrame:
    """Return the ``quoted_rate`` and rebased ``rate`` of each numeric entry in usable responses."""
    entries = get_usable_responses(responses, base).selectExpr(
        "response_id", "fetched_at", "base_rate", "explode(rates) AS (currency, value)"
    )
    parsed = entries.withColumn(
        "quoted_rate", F.explode(F.array(as_number(F.col("value"))))
    )
    return parsed.filter("quoted_rate IS NOT NULL").selectExpr(
        "response_id",
        "currency",
        "fetched_at",
        "quoted_rate",
        "try_divide(quoted_rate, base_rate) AS rate",
    )


def extract_quotes(responses: DataFrame, base: str = EUR) -> DataFrame:
    """Return the valid quotes: rows from ``get_rebased_rates`` with a positive quoted rate."""
    return (
        get_rebased_rates(responses, base).filter("quoted_rate > 0").drop("quoted_rate")
    )


def get_latest_quotes(responses: DataFrame) -> DataFrame:
    """Return each currency's latest EUR quote and ``quotes`` count. Supports streaming input."""
    latest_quote = F.max(
        F.struct("fetched_at", "response_id", F.col("rate").alias("eur_rate"))
    )
    by_currency = extract_quotes(responses).groupBy("currency")
    aggregated = by_currency.agg(
        latest_quote.alias("newest"), F.count("*").alias("quotes")
    )
    return aggregated.select("currency", "newest.*", "quotes")


def _rebased_map() -> Column:
    return F.transform_values(
        "rates", lambda _, value: as_number(value) / F.col("base_rate")
    )
