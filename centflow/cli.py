"""Command-line interface with one subcommand per job. Arguments are validated before Spark starts."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from centflow import schemas
from centflow.errors import CentflowError
from centflow.functions.times import utc_now
from centflow.mart import changes, upkeep
from centflow.mart.chains import MartSources
from centflow.orders import backlog, housekeeping, intake, repairs
from centflow.orders.database_transfer import (
    OrderDatabases,
    append_batches_to_database,
    transfer_between_databases,
)
from centflow.orders.end_to_end import load_and_transfer
from centflow.orders.generation import OrderGenerator, generate_batch
from centflow.orders.transfer import OnError, transfer
from centflow.plans.index import PLANS
from centflow.rates.history import RATE_HISTORY, write_rate_history
from centflow.rates.pricing import RateFeed
from centflow.reports.reconciliation import timing_differences
from centflow.session import build_session
from centflow.sources.database import Database
from centflow.sources.store import OrderStore
from centflow.sources.table import Table, read_any
from centflow.streaming.ledger_changes import LedgerChangeConsumer, track_reopenings
from centflow.streaming.orders import RecurringTransfer, generate_and_transfer, ingest
from centflow.streaming.schedule import Schedule, await_all, read_file_stream

Job = Callable[[SparkSession, Namespace], object]


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _read_json_file(path: str) -> dict[str, str]:
    try:
        return json.loads(Path(path).read_text())
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _required_option(help_text: str, **kwargs: object) -> dict:
    return {"required": True, "help": help_text, **kwargs}


_BASE_CURRENCY_OPTION = {
    "--base": {"default": schemas.EUR, "help": "currency to convert to (default: EUR)"}
}
_STORE_OPTIONS = {
    "--source": _required_option("location of the source and the ledger"),
    "--target": _required_option("location of the target"),
    **_BASE_CURRENCY_OPTION,
}
_NOW_HELP = "run time in UTC; rates fetched later are left out (default: the clock)"
_NOW_OPTION = {"--now": {"type": datetime.fromisoformat, "help": _NOW_HELP}}
_RATE_OPTIONS = {
    "--rates": _required_option("Parquet data with the landed rate responses"),
    "--fallback": _required_option("Parquet data with the fallback rates"),
}
_RATE_HISTORY_OPTIONS = _RATE_OPTIONS | {
    "--history": {"help": "location of a rate history, to save parsing"}
}
_INCOMING_OPTION = {
    "--incoming": _required_option("Parquet data with raw order messages")
}
_GENERATOR_OPTIONS = {
    "--catalog": _required_option("Parquet data with the landed catalog responses"),
    "--batch-size": _required_option("orders per batch", type=int),
    "--max-age-days": {
        "type": int,
        "default": 7,
        "help": "most whole days an order is back-dated",
    },
    "--seed": {"type": int, "default": 1, "help": "seed of the random draws"},
}
_TRIGGER_OPTIONS = {
    "--every": {
        "type": _parse_minutes,
        "help": "minutes between runs (default: until used up)",
    },
    "--increment-bytes": {
        "type": int,
        "help": "landed bytes per increment (default: all)",
    },
}
_CHANGES_OPTION = {
    "--changes": _required_option("folder in which files of ledger changes land")
}
_OUTPUT_OPTION = {"--output": _required_option("new folder for the result")}
_MART_SOURCE_OPTIONS = {
    "--orders": _required_option("Parquet data with the mart's orders"),
    "--transactions": _required_option("Parquet data with their transactions"),
    "--verifications": _required_option("Parquet data with their verifications"),
}
_MART_OPTIONS = {
    "--mart": _required_option("location of the mart")
} | _MART_SOURCE_OPTIONS
_DATABASE_OPTIONS = {
    "--source-url": _required_option(
        "JDBC URL of the database with the orders and the ledger"
    ),
    "--target-url": _required_option("JDBC URL of the database with the target"),
    "--source-options": {
        "type": _read_json_file,
        "default": {},
        "help": "JSON file of JDBC options",
    },
    "--target-options": {
        "type": _read_json_file,
        "default": {},
        "help": "JSON file of JDBC options",
    },
    "--orders-table": {
        "default": schemas.SOURCE.name,
        "help": "name of the order table",
    },
    **_BASE_CURRENCY_OPTION,
}


def _on_error_option(default: OnError) -> dict:
    help_text = f"what to do about unpriceable orders (default: {default})"
    option = {
        "type": OnError,
        "choices": list(OnError),
        "default": default,
        "help": help_text,
    }
    return {"--on-error": option}


_COMMANDS: dict[str, tuple[Job, dict]] = {}


def _command(name: str, options: dict) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options)
        return job

    return register


@_command(
    "init",
    _STORE_OPTIONS
    | {"--monthly": {"action": "store_true", "help": "one folder per month"}},
)
def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the source, ledger and target tables if they do not exist."""
    _open_store(spark, args).create_tables(args.monthly)


@_command("generate", _STORE_OPTIONS | _GENERATOR_OPTIONS | _NOW_OPTION)
def _generate(spark: SparkSession, args: Namespace) -> object:
    """Append one batch of synthetic orders to the source."""
    catalog = _read(spark, args.catalog, schemas.RESPONSES_SCHEMA)
    return generate_batch(
        _open_store(spark, args).source(), catalog, _build_generator(args), args.now
    )


@_command("load", _STORE_OPTIONS | _INCOMING_OPTION | _NOW_OPTION)
def _load(spark: SparkSession, args: Namespace) -> object:
    """Insert valid new orders into the source and quarantine invalid messages."""
    return intake.load_new_orders(
        _open_store(spark, args), _read_incoming_orders(spark, args), args.now
    )


@_command("load-batches", _STORE_OPTIONS | _INCOMING_OPTION | _NOW_OPTION)
def _load_batches(spark: SparkSession, args: Namespace) -> None:
    """Append each order batch to the source atomically."""
    outcomes = intake.append_batches(
        _open_store(spark, args), _read_incoming_orders(spark, args), args.now
    )
    outcomes.groupBy("outcome").count().show()


@_command(
    "transfer",
    _STORE_OPTIONS | _RATE_OPTIONS | _on_error_option(OnError.FAIL) | _NOW_OPTION,
)
def _transfer(spark: SparkSession, args: Namespace) -> object:
    """Convert pending orders, load them into the target and mark them as processed."""
    return transfer(
        _open_store(spark, args), _load_rate_feed(spark, args), args.now, args.on_error
    )


@_command(
    "load-and-transfer",
    _STORE_OPTIONS
    | _INCOMING_OPTION
    | _RATE_OPTIONS
    | _on_error_option(OnError.QUARANTINE)
    | _NOW_OPTION,
)
def _load_and_transfer(spark: SparkSession, args: Namespace) -> object:
    """Create the tables, load raw orders and transfer them."""
    store = _open_store(spark, args)
    feed = _load_rate_feed(spark, args)
    return load_and_transfer(
        store, _read_incoming_orders(spark, args), feed, args.now, args.on_error
    )


@_command("database-generate", _DATABASE_OPTIONS | _GENERATOR_OPTIONS | _NOW_OPTION)
def _database_generate(spark: SparkSession, args: Namespace) -> object:
    """Insert one batch of synthetic orders into the source database atomically."""
    catalog = _read(spark, args.catalog, schemas.RESPONSES_SCHEMA)
    batch = _build_generator(args).batch(catalog, args.now)
    databases = _open_databases(spark, args)
    return databases.source.insert(databases.orders_spec, batch)


@_command(
    "database-load-batches",
    _DATABASE_OPTIONS | _INCOMING_OPTION | _OUTPUT_OPTION | _NOW_OPTION,
)
def _database_load_batches(spark: SparkSession, args: Namespace) -> None:
    """Append each order batch to the source database atomically and write the batch outcomes."""
    databases = _open_databases(spark, args)
    incoming = _read_incoming_orders(spark, args)
    result = append_batches_to_database(
        databases.source, incoming, args.now, databases.orders_spec
    )
    result.outcomes.rows.write.parquet(args.output)


@_command(
    "database-transfer",
    _DATABASE_OPTIONS
    | _RATE_OPTIONS
    | {
        "--quarantine": {
            "help": "location for unpriceable orders (default: they fail the run)"
        }
    }
    | _NOW_OPTION,
)
def _database_transfer(spark: SparkSession, args: Namespace) -> object:
    """Transfer pending orders from the source database to the target database."""
    feed = _load_rate_feed(spark, args)
    return transfer_between_databases(
        _open_databases(spark, args), feed, args.now, args.quarantine
    )


@_command(
    "drain",
    _STORE_OPTIONS
    | _RATE_OPTIONS
    | {"--portion": _required_option("orders per commit", type=int)}
    | _NOW_OPTION,
)
def _drain_backlog(spark: SparkSession, args: Namespace) -> None:
    """Process a large backlog oldest first, committing each batch separately."""
    log = backlog.drain(
        _open_store(spark, args), _load_rate_feed(spark, args), args.now, args.portion
    )
    log.orderBy("round_no", ascending=False).show()


@_command("retry", _STORE_OPTIONS | _RATE_OPTIONS | _NOW_OPTION)
def _retry_quarantined(spark: SparkSession, args: Namespace) -> object:
    """Retry pricing quarantined orders with normalized currency codes."""
    return repairs.retry_quarantine(
        _open_store(spark, args), _load_rate_feed(spark, args), args.now
    )


@_command("park", _STORE_OPTIONS | _RATE_OPTIONS | _NOW_OPTION)
def _quarantine_unpriceable(spark: SparkSession, args: Namespace) -> object:
    """Quarantine pending orders that cannot be priced."""
    return repairs.park_unpriceable_orders(
        _open_store(spark, args), _load_rate_feed(spark, args), args.now
    )


@_command("requeue-lost", _STORE_OPTIONS)
def _requeue_lost(spark: SparkSession, args: Namespace) -> object:
    """Requeue orders that are marked as processed in the ledger but missing from the target."""
    return repairs.requeue_lost_orders(_open_store(spark, args)).count()


@_command(
    "rate-history",
    {
        "--rates": _RATE_OPTIONS["--rates"],
        "--history": _required_option("location of the rate history"),
    },
)
def _update_rate_history(spark: SparkSession, args: Namespace) -> None:
    """Add newly landed rate responses to the EUR rate history table."""
    write_rate_history(_read(spark, args.rates, schemas.RESPONSES_SCHEMA), args.history)


@_command("value-when-placed", _STORE_OPTIONS | _RATE_HISTORY_OPTIONS | _OUTPUT_OPTION)
def _value_at_order_date(spark: SparkSession, args: Namespace) -> None:
    """Write each order's EUR value as of its order date and the difference from the booked amount."""
    store = _open_store(spark, args)
    tables = store.source().read(), store.beside_target(schemas.TARGET).require().read()
    timing_differences(*tables, _load_rate_feed(spark, args)).write.parquet(args.output)


@_command("reprice", _STORE_OPTIONS | _RATE_HISTORY_OPTIONS | _NOW_OPTION)
def _reprice(spark: SparkSession, args: Namespace) -> object:
    """Reprice EUR rows that were booked at a fallback rate despite a recent quote."""
    return repairs.reprice_fallback_rows(
        _open_store(spark, args), _load_rate_feed(spark, args), args.now
    )


@_command("repair-rate-dates", _STORE_OPTIONS | _RATE_HISTORY_OPTIONS)
def _repair_rate_dates(spark: SparkSession, args: Namespace) -> None:
    """Correct the dates of live EUR rates that were stored with the fallback rate's date."""
    repairs.repair_rate_dates(_open_store(spark, args), _load_rate_feed(spark, args))


@_command(
    "archive",
    _STORE_OPTIONS
    | {"--before": _required_option("cut-off in UTC", type=datetime.fromisoformat)},
)
def _archive(spark: SparkSession, args: Namespace) -> object:
    """Archive settled orders created before a cutoff, removing them from the source and ledger."""
    return housekeeping.archive_settled(_open_store(spark, args), args.before)


@_command("compact-store", _STORE_OPTIONS)
def _compact_store(spark: SparkSession, args: Namespace) -> object:
    """Compact the source, ledger and target, and report file and row counts before and after."""
    return "\n".join(map(str, housekeeping.compact_store(_open_store(spark, args))))


@_command(
    "stream-ledger", _STORE_OPTIONS | _CHANGES_OPTION | _RATE_OPTIONS | _TRIGGER_OPTIONS
)
def _stream_ledger(spark: SparkSession, args: Namespace) -> None:
    """Apply ledger changes from a file stream and run a transfer after each hour with changes."""
    consumer = LedgerChangeConsumer(
        _open_store(spark, args), lambda: _load_rate_feed(spark, args)
    )
    await_all(
        consumer.follow(
            _read_ledger_changes(spark, args), _build_schedule(args, args.every)
        )
    )


@_command(
    "stream-reopened",
    _CHANGES_OPTION
    | {"--orders": _required_option("table or Parquet data with the source orders")}
    | {
        "--ledger": _required_option(
            "table or Parquet data with the ledger before any of the changes"
        )
    }
    | {"--location": _required_option("location for the table of reopened orders")}
    | _TRIGGER_OPTIONS,
)
def _stream_reopened(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of orders that ledger changes have reset to pending."""
    tables = partial(read_any, spark, args.orders), read_any(spark, args.ledger)
    schedule = Schedule(f"{args.location}/checkpoints", args.every)
    await_all(
        track_reopenings(
            _read_ledger_changes(spark, args), *tables, args.location, schedule
        )
    )


@_command("stream-load", _STORE_OPTIONS | _INCOMING_OPTION | _TRIGGER_OPTIONS)
def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw order messages from a file stream into the source."""
    messages = read_file_stream(
        spark, args.incoming, schemas.INCOMING_ORDERS.ddl, args.increment_bytes
    )
    await_all(
        ingest(_open_store(spark, args), messages, _build_schedule(args, args.every))
    )


@_command(
    "stream-transfer",
    _STORE_OPTIONS
    | {
        "--landing": {
            "help": "folder in which files of orders land (default: use the source)"
        }
    }
    | _RATE_OPTIONS
    | _on_error_option(OnError.QUARANTINE)
    | _TRIGGER_OPTIONS,
)
def _stream_transfer(spark: SparkSession, args: Namespace) -> None:
    """Continuously transfer new orders from the source or from a landing directory."""
    recurring_transfer = _build_recurring_transfer(spark, args)
    schedule = _build_schedule(args, args.every)
    if args.landing:
        order_stream = read_file_stream(
            spark, args.landing, schemas.SOURCE.ddl, args.increment_bytes
        )
        await_all(recurring_transfer.follow(order_stream, schedule))
    else:
        await_all(recurring_transfer.sweep(schedule))


@_command(
    "generate-and-transfer",
    _STORE_OPTIONS
    | _GENERATOR_OPTIONS
    | _RATE_OPTIONS
    | _on_error_option(OnError.QUARANTINE)
    | {
        "--generate-every": {
            "type": _parse_minutes,
            "default": "10",
            "help": "minutes (default: 10)",
        }
    }
    | {
        "--transfer-every": {
            "type": _parse_minutes,
            "default": "60",
            "help": "minutes (default: 60)",
        }
    },
)
def _generate_and_transfer(spark: SparkSession, args: Namespace) -> None:
    """Run order generation and the transfer concurrently until stopped."""
    catalog_stream = read_file_stream(spark, args.catalog, schemas.RESPONSES_SCHEMA)
    generation_schedule = _build_schedule(args, args.generate_every)
    transfer_schedule = _build_schedule(args, args.transfer_every)
    recurring_transfer = _build_recurring_transfer(spark, args)
    await_all(
        generate_and_transfer(
            catalog_stream,
            _build_generator(args),
            generation_schedule,
            recurring_transfer,
            transfer_schedule,
        )
    )


@_command("mart-rebuild", _MART_OPTIONS | _NOW_OPTION)
def _mart_rebuild(spark: SparkSession, args: Namespace) -> object:
    """Build the purchases mart from scratch."""
    mart = Table(spark, args.mart, schemas.PURCHASES)
    return upkeep.rebuild(mart, _read_mart_sources(spark, args), args.now)


@_command(
    "mart-delta",
    _MART_SOURCE_OPTIONS
    | {"--purchases": _required_option("the mart's path")}
    | _OUTPUT_OPTION,
)
def _mart_delta(spark: SparkSession, args: Namespace) -> None:
    """Write the source rows that are missing from the purchases mart or newer than it."""
    paths = (args.orders, args.transactions, args.verifications, args.purchases)
    changes.compute_delta_from_tables(
        *(read_any(spark, path) for path in paths)
    ).write.parquet(args.output)


@_command("mart-refresh", _MART_OPTIONS | _NOW_OPTION)
def _mart_refresh(spark: SparkSession, args: Namespace) -> object:
    """Merge new and changed orders into the purchases mart."""
    mart = Table(spark, args.mart, schemas.PURCHASES).require()
    return upkeep.refresh(mart, _read_mart_sources(spark, args), args.now)


@_command("mart-prune", _MART_OPTIONS)
def _mart_prune(spark: SparkSession, args: Namespace) -> None:
    """Move orphaned mart rows, whose source chain no longer exists, to a table of deleted rows."""
    mart = Table(spark, args.mart, schemas.PURCHASES).require()
    deleted_table = Table(spark, args.mart, upkeep.DELETED_PURCHASES)
    pruned = upkeep.prune_deleted_chains(
        mart, deleted_table, _read_mart_sources(spark, args)
    )
    pruned.groupBy("reason").sum("mart_rows").show()


@_command("mart-shrink", {"--mart": _MART_OPTIONS["--mart"]})
def _mart_deduplicate(spark: SparkSession, args: Namespace) -> object:
    """Deduplicate the purchases mart, keeping the latest upload of each chain."""
    return upkeep.keep_latest_uploads(
        Table(spark, args.mart, schemas.PURCHASES).require()
    )


@_command("compact", {"table": {"help": "path of a stored table: <location>/<name>"}})
def _compact_table(spark: SparkSession, args: Namespace) -> object:
    """Compact a table into one directory and list the directories it no longer references."""
    table = Table.at(spark, args.table)
    table.compact()
    return "\n".join(table.unused_folders())


@_command(
    "plan",
    {
        "name": {"choices": list(PLANS), "metavar": "NAME", "help": ", ".join(PLANS)},
        "--tables": _required_option("folder with a snapshot of the input tables"),
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "run time, for plans that have one",
        },
        "--output": {
            "help": "new folder for the whole result (default: print its first rows)"
        },
    },
)
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run a report or dry-run a job against a snapshot without modifying it."""
    plan = PLANS[args.name]
    use_as_of = args.as_of and "now" in inspect.signature(plan).parameters
    result = (
        plan(spark, args.tables, now=args.as_of)
        if use_as_of
        else plan(spark, args.tables)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its result and return the exit status."""
    parser = argparse.ArgumentParser(prog="centflow")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, option in options.items():
            subparser.add_argument(flag, **option)
        subparser.set_defaults(job=job, now=None, history=None)
    args = parser.parse_args(argv)
    args.now_given, args.now = args.now is not None, args.now or utc_now()

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("centflow").setLevel(logging.INFO)
    try:
        result = args.job(spark or build_session(), args)
    except (CentflowError, AnalysisException) as error:
        print(f"centflow: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(result)
    return 0


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _open_store(spark: SparkSession, args: Namespace) -> OrderStore:
    return OrderStore(spark, args.source, args.target, args.base)


def _open_databases(spark: SparkSession, args: Namespace) -> OrderDatabases:
    """Open the source and target databases, creating any missing tables."""
    source = Database(spark, args.source_url, args.source_options)
    target = Database(spark, args.target_url, args.target_options)
    databases = OrderDatabases(source, target, args.base, args.orders_table)
    databases.create_tables()
    return databases


def _load_rate_feed(spark: SparkSession, args: Namespace) -> RateFeed:
    responses = _read(spark, args.rates, schemas.RESPONSES_SCHEMA)
    history = (
        Table(spark, args.history, RATE_HISTORY).require().read()
        if args.history
        else None
    )
    feed = RateFeed(
        responses, _read(spark, args.fallback, schemas.FALLBACK_RATES_SCHEMA), history
    )
    return feed.known_at(args.now) if args.now_given else feed


def _read_incoming_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read(spark, args.incoming, schemas.INCOMING_ORDERS.ddl)


def _read_ledger_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_file_stream(
        spark, args.changes, schemas.LEDGER_CHANGES.ddl, args.increment_bytes
    )


def _build_generator(args: Namespace) -> OrderGenerator:
    return OrderGenerator(args.batch_size, args.max_age_days, args.seed)


def _build_schedule(args: Namespace, interval: timedelta | None) -> Schedule:
    return Schedule(f"{args.source}/checkpoints", interval)


def _build_recurring_transfer(
    spark: SparkSession, args: Namespace
) -> RecurringTransfer:
    store = _open_store(spark, args)
    return RecurringTransfer(
        store, lambda: _load_rate_feed(spark, args), on_error=args.on_error
    )


def _read_mart_sources(spark: SparkSession, args: Namespace) -> MartSources:
    return MartSources(
        _read(spark, args.orders, schemas.MART_ORDERS_SCHEMA),
        _read(spark, args.transactions, schemas.MART_TRANSACTIONS_SCHEMA),
        _read(spark, args.verifications, schemas.MART_VERIFICATIONS_SCHEMA),
    )
