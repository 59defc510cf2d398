"""End-to-end pipeline: create the tables, ingest raw orders, convert them and mark them processed."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from centflow.errors import SettingsError
from centflow.orders.intake import IntakeReport, load_new_orders
from centflow.orders.transfer import OnError, TransferReport, transfer
from centflow.rates.pricing import RateFeed
from centflow.sources.store import OrderStore


@dataclass(frozen=True)
class EndToEndReport:
    """Row counts for each pipeline stage."""

    intake: IntakeReport
    transfer: TransferReport


def load_and_transfer(
    store: OrderStore,
    incoming: DataFrame,
    feed: RateFeed,
    now: datetime,
    on_error: OnError = OnError.QUARANTINE,
) -> EndToEndReport:
    """Ingest raw orders and transfer them to the target. Safe to retry, as each stage is idempotent."""
    settings = {"store": store, "incoming": incoming, "feed": feed, "now": now}
    missing = [name for name, value in settings.items() if value is None]
    if missing:
        raise SettingsError(f"missing settings: {', '.join(missing)}")
    if on_error not in OnError:
        raise SettingsError(f"on_error must be one of {', '.join(OnError)}")
    store.create_tables()
    intake_report = load_new_orders(store, incoming, now)
    return EndToEndReport(intake_report, transfer(store, feed, now, on_error))
