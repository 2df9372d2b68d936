"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spanledger import schemas
from spanledger.operators.lookup import state_as_of
from spanledger.operators.maintenance import audit_history
from spanledger.plans import archive, loading, maintenance, merging
from spanledger.plans.back_out import back_out
from spanledger.queries.catalog import get_builtin_queries
from spanledger.session import build_session
from spanledger.sources.landing import LandingArea
from spanledger.sources.manifests import ManifestFolder
from spanledger.sources.staging_table import ARRIVAL_ORDER
from spanledger.sources.warehouse import Warehouse
from spanledger.streaming import history, landing, scheduled

logger = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_OPTIONS: dict[str, dict] = {
    "--warehouse": {
        "required": True,
        "help": "root of staging, history and quarantine",
    },
    "--archive": {"required": True, "help": "root of the event archive"},
    "--landing": {"required": True, "help": "root of the landed files"},
    "--url-prefix": {"help": "what URLs call the landing root, if not its own path"},
    "--manifests": {"required": True, "help": "folder of manifest documents"},
    "--source": {"required": True, "help": "Parquet table or folder to read"},
    "--target": {"required": True, "help": "folder to write"},
    "--label": {
        "required": True,
        "help": "names the load; a label is loaded only once",
    },
    "--scale": {
        "type": int,
        "default": 1,
        "help": "further copies of the fleet (default 1)",
    },
    "--interval": {
        "type": _minutes,
        "default": "5",
        "help": "minutes per batch (default 5)",
    },
    "--continuous": {
        "action": "store_true",
        "help": "keep running instead of catching up once",
    },
    "--flush": {
        "action": "store_true",
        "help": "the input is finished: close its last window too",
    },
    "--manifest": {
        "help": "the one manifest to load, by its path in the folder; default: all failed"
    },
    "--keep-staged": {
        "action": "store_true",
        "help": "flag merged rows instead of dropping them",
    },
    "--decode-keys": {
        "action": "store_true",
        "help": "undo the URL encoding of announced keys",
    },
    "--at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "an ISO time, UTC if bare",
    },
    "--data": {"required": True, "help": "folder with one Parquet table per name"},
    "--output": {
        "help": "new Parquet folder for the result; by default its first rows are shown"
    },
    "name": {
        "choices": sorted(get_builtin_queries()),
        "metavar": "NAME",
        "help": "see below",
    },
}
_COMMANDS: list[tuple[Command, Sequence[str]]] = []


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        _COMMANDS.append((function, options))
        return function

    return register


@contextmanager
def _acquire_write_lease(spark: SparkSession, options: Options) -> Iterator[Warehouse]:
    warehouse = Warehouse(spark, options.warehouse)
    with warehouse.lease() as acquired:
        if not acquired:
            raise SystemExit(f"another run is writing to {warehouse.root}")
        yield warehouse


def _landing(spark: SparkSession, options: Options) -> LandingArea:
    return LandingArea(spark, options.landing, options.url_prefix)


def _get_run_interval(options: Options) -> timedelta | None:
    return options.interval if options.continuous else None


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


@_register_command("--source", "--archive", "--warehouse")
def prepare_archive(spark: SparkSession, options: Options) -> None:
    """Convert a trip table to events and write them to the archive."""
    trips = spark.read.schema(schemas.TRIP).parquet(options.source)
    with _acquire_write_lease(spark, options) as warehouse:
        archive.prepare_archive(trips, options.archive, warehouse.quarantine)


@_register_command("--archive", "--target", "--scale")
def publish_archive(spark: SparkSession, options: Options) -> None:
    """Replay the archive into a folder of stream records."""
    logger.info(
        "%s",
        archive.publish_archive(spark, options.archive, options.target, options.scale),
    )


@_register_command("--source", "--target", "--warehouse", "--interval", "--continuous")
def land(spark: SparkSession, options: Options) -> None:
    """Write the payloads from a folder of stream records to gzipped files."""
    records = spark.readStream.schema(schemas.STREAM_RECORD).parquet(options.source)
    checkpoint = Warehouse(spark, options.warehouse).checkpoint("payloads")
    landing.land_payloads(
        records, options.target, checkpoint, _get_run_interval(options)
    )


@_register_command(
    "--source",
    "--landing",
    "--url-prefix",
    "--warehouse",
    "--interval",
    "--continuous",
    "--keep-staged",
    "--decode-keys",
    "--flush",
)
def load_and_merge(spark: SparkSession, options: Options) -> None:
    """Load the files referenced by a folder of queue messages and merge them into the history."""
    scheduled.load_and_merge(
        spark.readStream.schema(schemas.QUEUE_MESSAGE).parquet(options.source),
        _landing(spark, options),
        Warehouse(spark, options.warehouse),
        options.interval,
        _get_run_interval(options),
        options.keep_staged,
        options.decode_keys,
        options.flush,
    )


@_register_command(
    "--source",
    "--manifests",
    "--warehouse",
    "--interval",
    "--continuous",
    "--decode-keys",
    "--flush",
)
def drain_queue(spark: SparkSession, options: Options) -> None:
    """Write one manifest per interval for the files referenced by a folder of queue messages."""
    scheduled.drain_queue(
        spark.readStream.schema(schemas.QUEUE_MESSAGE).parquet(options.source),
        ManifestFolder(spark, options.manifests),
        Warehouse(spark, options.warehouse).checkpoint("manifests"),
        options.interval,
        _get_run_interval(options),
        options.decode_keys,
        options.flush,
    )


@_register_command("--landing", "--url-prefix", "--target", "--warehouse", "--at")
def take_up(spark: SparkSession, options: Options) -> None:
    """Incrementally append events from files landed since the last run to a table, without a queue."""
    with _acquire_write_lease(spark, options) as warehouse:
        watcher = landing.NewFileWatcher(
            _landing(spark, options), options.target, warehouse.quarantine
        )
        watcher.take_up(run_start=options.at)


@_register_command(
    "--source", "--landing", "--warehouse", "--interval", "--continuous", "--flush"
)
def stream(spark: SparkSession, options: Options) -> None:
    """Land a folder of stream records and merge their events into the history."""
    records = spark.readStream.schema(schemas.STREAM_RECORD).parquet(options.source)
    warehouse = Warehouse(spark, options.warehouse)
    history.records_to_history(
        records,
        options.landing,
        warehouse,
        options.interval,
        _get_run_interval(options),
        options.flush,
    )


@_register_command("--manifests", "--landing", "--url-prefix", "--warehouse", "--label")
def load_manifests(spark: SparkSession, options: Options) -> None:
    """Append the files listed in stored manifests to staging."""
    manifests = ManifestFolder(spark, options.manifests).read()
    with _acquire_write_lease(spark, options) as warehouse:
        loading.load_manifests(
            manifests, _landing(spark, options), warehouse, options.label
        )


@_register_command(
    "--manifests", "--landing", "--url-prefix", "--warehouse", "--manifest"
)
def reload(spark: SparkSession, options: Options) -> None:
    """Load one manifest or retry all failed manifests, skipping any already loaded."""
    manifests = ManifestFolder(spark, options.manifests).read()
    with _acquire_write_lease(spark, options) as warehouse:
        loading.reload_manifests(
            manifests, _landing(spark, options), warehouse, options.manifest
        )


@_register_command("--source", "--warehouse", "--label")
def stage(spark: SparkSession, options: Options) -> None:
    """Append a table of typed events to staging."""
    events = spark.read.schema(schemas.STAGED_EVENT).parquet(options.source)
    with _acquire_write_lease(spark, options) as warehouse:
        warehouse.staging.append(events, options.label)


@_register_command("--warehouse")
def flag_loaded(spark: SparkSession, options: Options) -> None:
    """Mark staged rows as processed if they match the start of an existing history version."""
    with _acquire_write_lease(spark, options) as warehouse:
        merging.mark_loaded_as_processed(warehouse.staging, warehouse.history)


@_register_command("--warehouse", "--keep-staged")
def merge(spark: SparkSession, options: Options) -> None:
    """Merge the unprocessed staged rows into the history."""
    with _acquire_write_lease(spark, options) as warehouse:
        merging.merge_staging(
            warehouse.staging,
            warehouse.history,
            warehouse.quarantine,
            options.keep_staged,
        )


@_register_command("--source", "--warehouse")
def import_history(spark: SparkSession, options: Options) -> None:
    """Replace the history with an existing SCD Type 2 table."""
    with _acquire_write_lease(spark, options) as warehouse:
        warehouse.history.replace(
            spark.read.schema(schemas.HISTORY).parquet(options.source)
        )


@_register_command("--archive", "--warehouse")
def backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild the history from the archive."""
    with _acquire_write_lease(spark, options) as warehouse:
        archive.backfill_history(
            options.archive, warehouse.history, warehouse.quarantine
        )


@_register_command("--warehouse")
def repair(spark: SparkSession, options: Options) -> None:
    """Repair the history so that each bike's versions have no gaps or overlaps."""
    with _acquire_write_lease(spark, options) as warehouse:
        maintenance.write_repaired_history(
            warehouse.history.read(), warehouse.history, warehouse.quarantine
        )


@_register_command("--warehouse", "--at")
def back_out_load(spark: SparkSession, options: Options) -> None:
    """Roll back the load with the given timestamp from the history, using retained staging rows."""
    with _acquire_write_lease(spark, options) as warehouse:
        merged = warehouse.staging.read().filter("processed")
        back_out(
            merged, warehouse.history, options.at, warehouse.withdrawn, ARRIVAL_ORDER
        )


@_register_command("--warehouse", "--at")
def reclaim(spark: SparkSession, options: Options) -> None:
    """Purge staging, move versions closed by the cutoff to the cold table, and list unused folders."""
    unused_paths = maintenance.reclaim_space(
        Warehouse(spark, options.warehouse), options.at
    )
    if unused_paths is None:
        raise SystemExit(f"another run is writing to {options.warehouse}")
    print(*unused_paths, sep="\n")


@_register_command("--landing", "--url-prefix", "--target", "--warehouse")
def compact_landing(spark: SparkSession, options: Options) -> None:
    """Compact the landed files into one typed, date-partitioned event table."""
    with _acquire_write_lease(spark, options) as warehouse:
        loading.compact_landing(
            _landing(spark, options), options.target, warehouse.quarantine
        )


@_register_command("--warehouse", "--at", "--output")
def as_of(spark: SparkSession, options: Options) -> None:
    """Report every bike's state as of the given timestamp."""
    versions = Warehouse(spark, options.warehouse).history.read(since=options.at)
    _write_or_show(state_as_of(versions, schemas.BIKES.key, options.at), options)


@_register_command("--warehouse", "--output")
def audit(spark: SparkSession, options: Options) -> None:
    """List the bikes whose history fails integrity checks."""
    versions = Warehouse(spark, options.warehouse).history.read()
    _write_or_show(
        audit_history(versions, schemas.BIKES.key).filter("NOT is_sound"), options
    )


@_register_command("name", "--data", "--output")
def query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query on a data folder."""
    _write_or_show(get_builtin_queries()[options.name](spark, options.data), options)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spanledger", description="Type-2 histories on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, option_names in _COMMANDS:
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=_get_docstring_summary(function),
            description=_get_docstring_summary(function),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=function)
        for name in option_names:
            subparser.add_argument(name, **_OPTIONS[name])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name:28} {_get_docstring_summary(function)}"
        for name, function in get_builtin_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spanledger").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)
