"""Change detection between the mart and its sources.

A chain needs a refresh if it is new (its order has no row in the mart) or stale (one of its three
records was updated strictly after any upload of that order). Comparing against the first upload is
equivalent, so the mart is aggregated to one row per order before the join, which prevents fan-out
from duplicate mart rows. A comparison with a null timestamp is treated as false.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.errors import MissingColumnError
from centflow.functions.times import MICROS_PER_HOUR, truncate_to_day, epoch_micros
from centflow.mart.chains import CHAIN_VALUE_COLUMNS, MartSources, OrderTransform
from centflow.operators.joins import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    salted_join,
    union_by_name,
)
from centflow.schemas import CHAIN_IDS
from centflow.sources.scratch import stage

CHANGED_AT = (
    "greatest(order_updated_at, transaction_updated_at, verification_updated_at)"
)
IS_NEW = "in_mart IS NULL"
IS_STALE = f"coalesce({CHANGED_AT} > first_upload, false)"
NEEDS_REFRESH = f"({IS_NEW} OR {IS_STALE})"
CHANGE_TYPE = f"if({IS_NEW}, 'new', 'stale')"

_REQUIRED_COLUMNS = {
    "order": {"id", "updated_at"},
    "transaction": {"id", "order_id", "updated_at"},
    "verification": {"transaction_id", "updated_at"},
    "purchase": {"order_id", "uploaded_at"},
}


def get_first_uploads(purchases: DataFrame) -> DataFrame:
    """Return one row per order in the mart, with its ``first_upload`` and ``in_mart`` as true."""
    uploads = purchases.groupBy("order_id").agg(
        F.min("uploaded_at").alias("first_upload")
    )
    return uploads.withColumn("in_mart", F.lit(True))


def join_chains_to_mart(sources: MartSources, purchases: DataFrame) -> DataFrame:
    """Return one row per chain, with the columns required to evaluate ``NEEDS_REFRESH``."""
    return sources.chains(_make_upload_join(purchases))


def compute_delta(
    sources: MartSources, purchases: DataFrame, keep: str = NEEDS_REFRESH
) -> DataFrame:
    """Return all source columns for chains matching ``keep`` (by default, new or stale chains).

    Duplicate source rows produce duplicate output rows, as in a regular join.
    """
    delta = sources.joined_rows(_make_upload_join(purchases), keep)

    def build_select_exprs(df: DataFrame, join_key: str, prefix: str) -> list[str]:
        return [
            f"{name} AS {prefix}_{name}" if name == join_key else name
            for name in df.columns
        ]

    return delta.selectExpr(
        *sources.order_rows.columns,
        *build_select_exprs(sources.transaction_rows, "order_id", "transaction"),
        *build_select_exprs(
            sources.verification_rows, "transaction_id", "verification"
        ),
    )


def compute_delta_from_tables(
    orders: DataFrame,
    transactions: DataFrame,
    verifications: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Run ``compute_delta`` on arbitrary schemas. Only the join keys and timestamps are required.

    Every source column is returned with its table's prefix, regardless of its name or type.
    """
    tables = dict(
        zip(_REQUIRED_COLUMNS, (orders, transactions, verifications, purchases))
    )
    *sources, mart = (
        _alias_passthrough_columns(df, entity) for entity, df in tables.items()
    )
    names = [
        f"{entity}_{name}"
        for entity in list(tables)[:-1]
        for name in tables[entity].columns
    ]
    return compute_delta(MartSources(*sources), mart).toDF(*names)


def summarize_change_reasons(sources: MartSources, purchases: DataFrame) -> DataFrame:
    """For each order that needs a refresh, report why and how many of its chains are affected."""
    order_columns = ["order_id", "in_mart", "first_upload", "order_updated_at"]
    chains = join_chains_to_mart(sources, purchases)
    transactions = chains.groupBy(
        *order_columns, "transaction_id", "transaction_updated_at"
    ).agg(
        F.expr("count(*) AS chains"),
        F.expr(f"count_if({NEEDS_REFRESH}) AS due_chains"),
        F.expr(
            "count_if(verification_updated_at > first_upload) AS verifications_changed"
        ),
    )
    orders = transactions.groupBy(order_columns).agg(
        F.expr("sum(chains) AS chains"),
        F.expr("sum(due_chains) AS due_chains"),
        F.expr(
            "count_if(transaction_updated_at > first_upload) AS transactions_changed"
        ),
        F.expr("sum(verifications_changed) AS verifications_changed"),
    )
    return orders.filter("due_chains > 0").selectExpr(
        "order_id",
        f"{CHANGE_TYPE} AS change_kind",
        "first_upload",
        "chains",
        "due_chains",
        "coalesce(order_updated_at > first_upload, false) AS order_changed",
        "transactions_changed",
        "verifications_changed",
    )


def find_missed_changes(sources: MartSources, purchases: DataFrame) -> DataFrame:
    """Find chains not flagged for refresh that are ``absent`` or whose ``values_differ``."""
    values = F.struct(*CHAIN_VALUE_COLUMNS).alias("values")
    unflagged = join_chains_to_mart(sources, purchases).filter(f"NOT {NEEDS_REFRESH}")
    uploaded = purchases.dropna(subset=CHAIN_IDS).select(*CHAIN_IDS, values).distinct()
    unmatched = unflagged.select(*CHAIN_IDS, values).join(
        uploaded, uploaded.columns, "left_anti"
    )
    mart_keys = purchases.selectExpr(
        *CHAIN_IDS, "'values_differ' AS finding"
    ).distinct()
    findings = unmatched.join(mart_keys, list(CHAIN_IDS), "left")
    return findings.selectExpr(*CHAIN_IDS, "coalesce(finding, 'absent') AS finding")


def compute_freshness(sources: MartSources, purchases: DataFrame) -> DataFrame:
    """Count chains uploaded since their last change and compute the upload lag, by change date."""
    changed = stage(
        sources.chains().selectExpr(*CHAIN_IDS, f"{CHANGED_AT} AS changed_at")
    ).rows
    uploads = purchases.select(*CHAIN_IDS, "uploaded_at").distinct()
    joined = salted_join(uploads, changed, CHAIN_IDS, hot=purchases)
    uploads_since_change = joined.filter("uploaded_at >= changed_at")
    lag_hours = (
        epoch_micros("uploaded_at") - epoch_micros("changed_at")
    ) / MICROS_PER_HOUR
    lags = uploads_since_change.groupBy(*CHAIN_IDS, "changed_at").agg(
        F.min(lag_hours).alias("lag")
    )
    by_day = union_by_name([changed, lags]).groupBy(
        truncate_to_day("changed_at").alias("changed_day")
    )
    return by_day.agg(
        F.expr("count_if(lag IS NULL) AS chains"),
        F.count("lag").alias("uploaded_chains"),
        F.avg("lag").alias("mean_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
    )


def find_deleted_chains(sources: MartSources, purchases: DataFrame) -> DataFrame:
    """Find mart chains no longer in the sources, with the first missing link as ``reason``."""
    mart_chains = purchases.groupBy(*CHAIN_IDS).agg(
        F.count("*").alias("mart_rows"), F.max("uploaded_at").alias("last_upload")
    )
    existence_checks = {
        "has_order": (sources.order_rows, ["order_id"]),
        "has_transaction": (sources.transaction_rows, ["order_id", "transaction_id"]),
        "has_verification": (
            sources.verification_rows,
            ["transaction_id", "verification_id"],
        ),
    }
    for flag, (source_df, keys) in existence_checks.items():
        existing = source_df.select(keys).distinct().withColumn(flag, F.lit(True))
        mart_chains = salted_join(
            mart_chains, existing, keys, "left", find_hot_keys(purchases, keys)
        )
    reason = """
        CASE WHEN order_id IS NULL OR transaction_id IS NULL OR verification_id IS NULL
                  THEN 'null_id'
             WHEN has_order IS NULL THEN 'order_gone'
             WHEN has_transaction IS NULL THEN 'transaction_gone'
             WHEN has_verification IS NULL THEN 'verification_gone'
        END AS reason
    """
    classified = mart_chains.selectExpr(*CHAIN_IDS, reason, "mart_rows", "last_upload")
    return classified.filter("reason IS NOT NULL")


def find_broken_links(sources: MartSources) -> DataFrame:
    """Find records that cannot form a chain because a direct parent or child record is missing."""
    orders = sources.orders()
    transactions = sources.transactions()

    def find_unmatched(
        left: DataFrame,
        right: DataFrame,
        join_key: str,
        hot_keys: HotKeys = NO_HOT_KEYS,
    ) -> DataFrame:
        return salted_join(
            left, right.select(join_key).distinct(), [join_key], "left_anti", hot_keys
        )

    problems = {
        ("order", "no_transaction"): find_unmatched(
            orders, sources.transaction_rows, "order_id"
        ),
        ("transaction", "no_order"): find_unmatched(
            transactions, sources.order_rows, "order_id", sources.hot_orders
        ),
        ("transaction", "no_verification"): find_unmatched(
            sources.transaction_rows.dropDuplicates(["transaction_id"]),
            sources.verification_rows,
            "transaction_id",
        ),
        ("verification", "no_transaction"): find_unmatched(
            sources.verifications(),
            sources.transaction_rows,
            "transaction_id",
            sources.hot_transactions,
        ),
    }
    return union_by_name(
        records.selectExpr(
            f"'{entity}' AS record_kind",
            f"{entity}_id AS record_id",
            f"'{problem}' AS problem",
            f"{entity}_updated_at AS updated_at",
        )
        for (entity, problem), records in problems.items()
    )


def _make_upload_join(purchases: DataFrame) -> OrderTransform:
    return lambda orders: orders.join(get_first_uploads(purchases), "order_id", "left")


def _alias_passthrough_columns(df: DataFrame, entity: str) -> DataFrame:
    """Alias passthrough columns by position to avoid ambiguous or misparsed column names."""
    required = _REQUIRED_COLUMNS[entity]
    names = [name.lower() for name in df.columns]
    if missing := required - set(names):
        raise MissingColumnError(
            f"the {entity}s have no {' and no '.join(sorted(missing))}"
        )
    return df.toDF(
        *(name if name in required else f"column_{i}" for i, name in enumerate(names))
    )
