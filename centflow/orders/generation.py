"""Generate synthetic orders at any volume for test and demo environments."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.errors import ConstraintError, SettingsError
from centflow.functions.draws import RowRandomGenerator
from centflow.functions.money import from_cents
from centflow.functions.times import instant
from centflow.rates.catalog import get_current_codes
from centflow.sources.table import Table

logger = logging.getLogger(__name__)

# Components of synthetic email addresses. The domains are reserved for examples by RFC 2606.
_GIVEN_NAMES = (
    "ada alex bao dana eli farah ivo jun kai lena mika noor omar pia ravi sam tess yuri"
)
_FAMILY_NAMES = (
    "adler brook costa diaz engel frost haas ito jones kim lind moreau novak okafor roy"
)
_DOMAINS = "example.com example.net example.org"

# Amounts range from 1.00 to 1000.00.
_LEAST_CENTS, _MOST_CENTS = 100, 100_000
_SECONDS_PER_DAY = 86_400
_TASK_SIZE = 4_000_000


@dataclass(frozen=True)
class OrderGenerator:
    """Deterministic order generator: the same settings and timestamp produce the same batch."""

    batch_size: int
    max_age_days: int = 7
    seed: int = 1

    def __post_init__(self) -> None:
        if self.batch_size < 0 or self.max_age_days < 0:
            raise SettingsError(
                "the batch size and the maximum age must not be negative"
            )

    def orders(self, df: DataFrame, id_cols: list[str]) -> DataFrame:
        """Generate one order per input row. Requires ``created_at`` and a currency ``codes`` array."""
        rng = RowRandomGenerator(self.seed, id_cols)
        age_days = rng.between("days", 0, self.max_age_days)
        age_seconds = age_days * _SECONDS_PER_DAY + rng.between(
            "seconds", 0, _SECONDS_PER_DAY - 1
        )
        return df.withColumns(
            {
                "order_id": rng.uuid("order_id"),
                "customer_email": _generate_email(rng),
                "order_date": F.col("created_at")
                - age_seconds * F.expr("INTERVAL '1' SECOND"),
                "amount": from_cents(rng.between("amount", _LEAST_CENTS, _MOST_CENTS)),
                "currency": rng.choice("currency", F.col("codes")),
            }
        ).drop("codes")

    def batch(self, catalog_responses_df: DataFrame, now: datetime) -> DataFrame:
        """Generate the batch for ``now``, using the currencies in the latest catalog."""
        spark = catalog_responses_df.sparkSession
        currency_codes = get_current_codes(catalog_responses_df)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, self.batch_size // _TASK_SIZE
        )
        df = spark.range(self.batch_size, numPartitions=num_partitions)
        df = df.withColumns(
            {"created_at": instant(now), "codes": F.lit(currency_codes)}
        )
        return self.orders(df, ["created_at", "id"])


def generate_batch(
    source: Table,
    catalog_responses_df: DataFrame,
    generator: OrderGenerator,
    now: datetime,
) -> int:
    """Insert one batch using the latest catalog's currencies and return the inserted row count.

    The insert is atomic and idempotent: on retry, all keys already exist and nothing is inserted.
    """
    try:
        inserted_count = source.insert(generator.batch(catalog_responses_df, now)).count
    except ConstraintError as error:
        if error.violations != {"existing_key": generator.batch_size}:
            raise
        inserted_count = 0
    logger.info("generated %d orders at %s", inserted_count, now)
    return inserted_count


def _generate_email(rng: RowRandomGenerator) -> Column:
    def choose_word(name: str, words: str) -> Column:
        return rng.choice(name, F.split(F.lit(words), " "))

    return F.concat(
        choose_word("given_name", _GIVEN_NAMES),
        F.lit("."),
        choose_word("family_name", _FAMILY_NAMES),
        rng.between("suffix", 1, 9999).cast("string"),
        F.lit("@"),
        choose_word("domain", _DOMAINS),
    )
