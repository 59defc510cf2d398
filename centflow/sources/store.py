"""Access to an order system's source, ledger and currency-converted target tables."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from centflow.errors import SettingsError
from centflow.schemas import EUR, LEDGER, SOURCE, TableSpec, target_spec
from centflow.sources.table import Table


def validate_base_currency(currency: str) -> None:
    """Require three uppercase letters, since the code is used in table and column names."""
    if not re.fullmatch("[A-Z]{3}", currency or ""):
        raise SettingsError(
            f"the base currency must be three capital letters, not {currency!r}"
        )


@dataclass(frozen=True)
class OrderStore:
    """Table locations and accessors. Each call reopens its table at the latest version."""

    spark: SparkSession
    source_location: str
    target_location: str
    base: str = EUR

    def __post_init__(self) -> None:
        if not self.source_location or not self.target_location:
            raise SettingsError("both a source and a target location are needed")
        validate_base_currency(self.base)

    def create_tables(
        self, monthly: bool = False, adopt: dict[str, str] | None = None
    ) -> None:
        """Create the source, ledger and target tables, leaving existing ones unchanged.

        ``monthly`` partitions the source and target by the month of ``order_date``. ``adopt`` maps
        table names to existing Parquet data used to initialize new tables.
        """
        monthly_by = "order_date" if monthly else None
        for table in (
            self.beside_source(replace(SOURCE, monthly_by=monthly_by)),
            self.beside_source(LEDGER),
            self.beside_target(replace(target_spec(self.base), monthly_by=monthly_by)),
        ):
            table.create((adopt or {}).get(table.spec.name))

    def source(self) -> Table:
        """Return the source table of orders in their original currency."""
        return self.beside_source(SOURCE).require()

    def ledger(self) -> Table:
        """Return the ledger table that tracks which orders have been transferred."""
        return self.beside_source(LEDGER).require()

    def target(self) -> Table:
        """Return the target table of orders converted to the base currency."""
        return self.beside_target(target_spec(self.base)).require()

    def beside_source(self, spec: TableSpec) -> Table:
        """Return a table in the source location. It is created on first write."""
        return Table(self.spark, self.source_location, spec)

    def beside_target(self, spec: TableSpec) -> Table:
        """Return a table in the target location. It is created on first write."""
        return Table(self.spark, self.target_location, spec)
