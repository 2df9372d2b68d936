"""Listing, opening and splitting landed files. The broken ones are made up for the tests."""

import random
import time
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from spanledger.schemas import STREAM_RECORD
from spanledger.session import settings
from spanledger.sources.file_store import get_storage_options
from spanledger.sources.file_tasks import split_objects
from spanledger.sources.landing import LandingArea, require_readable
from spanledger.streaming.landing import land_payloads
from tests import brute_force
from tests.scenes import LOADED_AT, write_landing_file
from tests.support import collect_multiset, get_physical_plan, rows_of, write_rows


def generate_edge_case_bodies(count):
    rng = random.Random(0)
    tokens = ["{", "{", "}", "}", "}", '"', "\\", "a", "\n", "🚲", '{"a":"}"}']
    nested_json = '{"a":' * 30 + '"\\"}"' + "}" * 30
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(count)]
    return [*bodies, f"{{}}{nested_json} {{}}{nested_json}{{"]


def split(body, chunk_bytes):
    data = body.encode()
    chunks = (
        data[start : start + chunk_bytes] for start in range(0, len(data), chunk_bytes)
    )
    return [
        (text.decode(), is_closed) for text, is_closed in split_objects(chunks, 1 << 30)
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7, 1 << 20])
def test_split_objects_matches_brute_force_scan(chunk_bytes):
    for body in [
        *generate_edge_case_bodies(2000),
        '{"a":1}' * 50_000,
        '{"a":"' + '\\"{ ' * 50_000 + '"}{}',
    ]:
        assert split(body, chunk_bytes) == brute_force.split_objects(body)


@pytest.mark.parametrize(
    "opening", ['{"bikeid": 1, ', '{"a":' * 9 + "1" + "}" * 9, '{"a": "']
)
def test_large_body_splits_quickly_regardless_of_prefix(opening):
    body = (
        opening
        + '{"bikeid": 1, "station_name": "A {brace} and \\"quotes\\""}' * 300_000
    )
    start_time = time.process_time()
    objects = split(body, 1 << 20)
    assert len(body) > 16 << 20 and time.process_time() - start_time < 5
    assert objects == brute_force.split_objects(body)


def test_small_and_large_files_are_split_consistently(spark, tmp_path):
    bodies = {
        f"{n}.gz": body
        for n, body in enumerate([*generate_edge_case_bodies(300), '{"a":"é"}' * 9_000])
    }
    for name, body in bodies.items():
        write_landing_file(tmp_path / str(len(body)) / name, body)
    landing = LandingArea(spark, str(tmp_path), url_prefix="")
    assert "object_no" not in "".join(
        get_physical_plan(landing.read()).split("Exchange")[1:]
    )
    landing.task_bytes = 60
    assert collect_multiset(require_readable(landing.read())) == Counter(
        (f"{len(body)}/{name}", object_no, *obj)
        for name, body in bodies.items()
        for object_no, obj in enumerate(brute_force.split_objects(body), 1)
    )


def test_all_files_except_writer_artifacts_are_read_or_reported(spark, tmp_path):
    readable_files = ["a.gz", "_b.gz", ".c.gz", "_redo/d.gz", "nosuffix", "08:00.gz"]
    for name in [*readable_files, "_SUCCESS", ".a.gz.crc", "_temporary/0/e.gz"]:
        write_landing_file(tmp_path / name, "{}")
    (tmp_path / "plain.txt").write_text("{}")
    write_landing_file(tmp_path / "endless.gz", '{"a": "' + "x" * 2000)
    landing = LandingArea(spark, str(tmp_path), url_prefix="")
    landing.max_object_bytes = 1000
    expected_errors = {"plain.txt": "corrupt_file", "endless.gz": "oversized_object"}
    assert (
        dict(rows_of(landing.read()["url", "problem"]))
        == dict.fromkeys(readable_files) | expected_errors
    )
    with pytest.raises(PySparkException, match="corrupt_file|oversized_object"):
        require_readable(landing.read()).collect()


def test_uncommitted_streaming_files_are_ignored(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "0.parquet", STREAM_RECORD, [(1, "a", LOADED_AT, "1", "{}")]
    )
    stream_df = spark.readStream.schema(STREAM_RECORD).parquet(str(tmp_path / "in"))
    land_payloads(stream_df, str(tmp_path / "out"), str(tmp_path / "progress"))
    write_landing_file(
        tmp_path / "out" / "prefix=data" / "part-of-a-lost-task.txt.gz", "{}"
    )
    for root in ("out", "out/prefix=data"):
        assert LandingArea(spark, str(tmp_path / root)).read().count() == 1


def test_reads_root_under_viewfs_mount_point(spark, tmp_path):
    write_landing_file(tmp_path / "files" / "a.gz", "{}")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.landing.link./mounted", tmp_path.as_uri())
    landing = LandingArea(spark, "viewfs://landing/mounted/files", url_prefix="")
    assert rows_of(require_readable(landing.read())) == [("a.gz", 1, "{}", True)]


def test_task_storage_options_are_derived_from_session_config(spark):
    # Dummy endpoint and credentials.
    s3a_conf = {
        "fs.s3a.endpoint": "store.example.org",
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.fleet.access.key": "special",
    }
    with settings(spark, s3a_conf):
        options = get_storage_options(spark, "s3://fleet/landing")
    assert options == {
        "endpoint_override": "store.example.org",
        "access_key": "special",
    }


def test_small_files_are_coalesced_and_task_count_scales_with_bytes(spark, tmp_path):
    landing = LandingArea(spark, str(tmp_path))
    cores = spark.sparkContext.defaultParallelism

    def count_tasks(num_files, file_size):
        listing_df = spark.range(num_files).selectExpr(
            "string(id) AS path", f"bigint({file_size}) AS size"
        )
        return landing.files(listing_df).tasks

    assert cores <= count_tasks(10_000 * cores, 1_000) <= 3 * cores
    assert count_tasks(1_000 * cores, landing.task_bytes // 4) == 250 * cores
