"""Extract currency codes from raw catalog API responses.

A response is valid if its status is 200 and its body is a complete, non-empty JSON object of the
form ``{code: name}``. Codes are not normalized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.errors import NoUsableResponseError
from centflow.functions.json_text import as_text, parse_document

CATALOG_SCHEMA = "map<string, variant>"


def parse_valid_catalogs(responses: DataFrame) -> DataFrame:
    """Return valid responses, each with a ``names`` map keyed by code and sorted ``codes``."""
    parsed = F.explode(F.array(parse_document(F.col("body"), CATALOG_SCHEMA))).alias(
        "names"
    )
    successful = responses.filter("http_status = 200").select(
        "response_id", "fetched_at", parsed
    )
    return successful.filter("size(names) > 0").withColumn(
        "codes", F.sort_array(F.map_keys("names"))
    )


def get_latest_catalog(responses: DataFrame) -> DataFrame:
    """Return the latest valid catalog, or an empty DataFrame if there is none."""
    return (
        parse_valid_catalogs(responses)
        .orderBy(F.desc("fetched_at"), F.desc("response_id"))
        .limit(1)
    )


def get_current_codes(responses: DataFrame) -> list[str]:
    """Return the currency codes in the latest valid catalog."""
    latest = get_latest_catalog(responses).select("codes").first()
    if latest is None:
        raise NoUsableResponseError("no catalog response lists any currency")
    return latest["codes"]


def build_catalog_history(responses: DataFrame) -> DataFrame:
    """Return each code's latest name, first and last seen times, response count and current flag."""
    entries = parse_valid_catalogs(responses).select(
        F.struct("fetched_at", "response_id").alias("response"),
        F.explode("names").alias("currency", "name"),
    )
    history = entries.groupBy("currency").agg(
        F.max_by(as_text(F.col("name")), "response").alias("currency_name"),
        F.min("response.fetched_at").alias("first_seen"),
        F.max("response.fetched_at").alias("last_seen"),
        F.count("*").alias("responses"),
    )
    current = get_latest_catalog(responses).selectExpr(
        "explode(codes) AS currency", "true AS listed"
    )
    # Safe to broadcast: this side only contains the codes from a single response.
    joined = history.join(F.broadcast(current), "currency", "left")
    return joined.withColumn("is_current", F.isnotnull("listed")).drop("listed")
