"""End-to-end tests for the CLI commands, from raw trips to query results."""

import pytest

from spanledger.cli import main
from spanledger.queries.catalog import get_builtin_queries
from spanledger.schemas import EVENT, HISTORY, QUEUE_MESSAGE, STREAM_RECORD
from spanledger.sources.tables import AppendTable, SnapshotTable
from spanledger.sources.warehouse import Warehouse
from tests.odd_tables import make_s3_notification
from tests.scenes import (
    LOADED_AT,
    as_json,
    event,
    write_landing_file,
    make_staging_df,
    version,
)
from tests.support import collect_multiset, rows_of, write_rows


def run(command, *flags, **options):
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    main([command, *flags, *option_args])


def test_archive_replay_produces_same_history_as_backfill(spark, odd_dir, tmp_path):
    archive_dir, records_dir, streaming_warehouse, backfill_warehouse = (
        tmp_path / name for name in ("archive", "records", "streamed", "rebuilt")
    )
    run(
        "prepare-archive",
        source=f"{odd_dir}/bike_trips.parquet",
        archive=archive_dir,
        warehouse=backfill_warehouse,
    )
    run("backfill", archive=archive_dir, warehouse=backfill_warehouse)
    run("publish-archive", archive=archive_dir, target=records_dir, scale=0)
    run(
        "stream",
        "--flush",
        source=records_dir,
        landing=tmp_path / "landing",
        warehouse=streaming_warehouse,
    )
    run("audit", warehouse=streaming_warehouse, output=tmp_path / "damaged")

    history_rows = collect_multiset(
        Warehouse(spark, streaming_warehouse).history.read()
    )
    assert history_rows and history_rows == collect_multiset(
        Warehouse(spark, backfill_warehouse).history.read()
    )
    assert spark.read.parquet(str(tmp_path / "damaged")).isEmpty()


def test_stored_manifest_can_be_loaded_into_another_warehouse(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing" / "b" / "1.gz",
        event("08:00", "start", 10),
        event("09:00", "stop", 20),
    )
    write_rows(
        tmp_path / "queue" / "0.parquet",
        QUEUE_MESSAGE,
        [("m", LOADED_AT, make_s3_notification("1.gz"))],
    )
    landing_options = {"landing": tmp_path / "landing", "url_prefix": "s3://"}
    queue_dir = tmp_path / "queue"
    run(
        "load-and-merge",
        "--flush",
        source=queue_dir,
        warehouse=tmp_path / "first",
        **landing_options,
    )
    run(
        "drain-queue",
        "--flush",
        source=tmp_path / "queue",
        manifests=tmp_path / "drained",
        warehouse=tmp_path / "second",
    )
    (manifest_path,) = (tmp_path / "drained").glob("2024*.json")
    assert (
        manifest_path.read_text()
        == (tmp_path / "first" / "manifests" / manifest_path.name).read_text()
    )
    run(
        "load-manifests",
        manifests=tmp_path / "first" / "manifests",
        warehouse=tmp_path / "second",
        label="reload",
        **landing_options,
    )
    run("merge", warehouse=tmp_path / "second")
    run(
        "as-of",
        warehouse=tmp_path / "second",
        at="2024-01-01T09:30+01:00",
        output=tmp_path / "answer",
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [
        version("08:00", "09:00", "start", 10)
    ]


def test_migration_from_legacy_loader(spark, warehouse, tmp_path):
    open_versions = [
        version("08:00", "open", "start", 10),
        version("09:00", "open", "stop", 20),
    ]
    write_rows(tmp_path / "old" / "0.parquet", HISTORY, open_versions)
    make_staging_df(spark, [event("09:00", "stop", 20)]).write.parquet(
        str(tmp_path / "events")
    )
    run("import-history", source=tmp_path / "old", warehouse=warehouse.root)
    run("repair", warehouse=warehouse.root)
    run("stage", source=tmp_path / "events", warehouse=warehouse.root, label="old")
    run("flag-loaded", warehouse=warehouse.root)
    assert sorted(rows_of(warehouse.history.read())) == [
        version("08:00", "09:00", "start", 10),
        open_versions[1],
    ]
    assert rows_of(warehouse.staging.read().select("processed")) == [(True,)]


def test_landed_payloads_can_be_ingested_and_compacted(spark, tmp_path):
    records = [
        (n, "a", LOADED_AT, "1", as_json(event("08:00", "start", 10))) for n in range(2)
    ]
    write_rows(tmp_path / "records" / "0.parquet", STREAM_RECORD, records)
    path_options = {
        "landing": tmp_path / "landing" / "prefix=data",
        "warehouse": tmp_path / "warehouse",
    }
    run(
        "land",
        source=tmp_path / "records",
        target=tmp_path / "landing",
        warehouse=path_options["warehouse"],
    )
    run("take-up", target=tmp_path / "arrivals", at=LOADED_AT, **path_options)
    run("compact-landing", target=tmp_path / "events", **path_options)
    assert AppendTable(spark, str(tmp_path / "arrivals"), EVENT).read().count() == 2
    assert rows_of(
        SnapshotTable(spark, str(tmp_path / "events"), "copies bigint")
        .read()
        .select("copies")
    ) == [(2,)]


def test_failed_manifest_can_be_reloaded_rolled_back_and_cleaned_up(
    spark, warehouse, tmp_path
):
    (tmp_path / "manifests").mkdir()
    (tmp_path / "landing").mkdir()
    (tmp_path / "manifests" / "_m.json").write_text(
        '{"entries":[{"url":"1","mandatory":true}]}'
    )
    path_options = {
        name: tmp_path / name for name in ("manifests", "landing", "warehouse")
    }
    run("load-manifests", label="first", url_prefix="", **path_options)
    write_landing_file(tmp_path / "landing" / "1", event("08:00", "start", 10))
    run("reload", manifest="_m.json", url_prefix="", **path_options)
    run("merge", "--keep-staged", warehouse=warehouse.root)
    assert rows_of(warehouse.history.read()) == [version("08:00", "open", "start", 10)]
    ((loaded_at,),) = rows_of(warehouse.staging.read().select("loaded_at"))
    run("back-out-load", warehouse=warehouse.root, at=loaded_at)
    run("reclaim", warehouse=warehouse.root, at=LOADED_AT)
    assert (
        warehouse.history.read().isEmpty() and not warehouse.history.superseded_paths()
    )


def test_write_command_exits_when_another_run_holds_the_lease(warehouse):
    with warehouse.lease(), pytest.raises(SystemExit, match="another run"):
        run("merge", warehouse=warehouse.root)


def test_builtin_queries_run_by_name(spark, odd_dir, capsys):
    assert "read_table" not in get_builtin_queries()
    run("query", "idle_bikes", data=odd_dir)
    assert "last_station_id" in capsys.readouterr().out
