"""Tests for reading, crawling and archiving the raw layer. The corrupt files are synthetic test data."""

import gzip
import json
import os
from datetime import UTC, date, datetime

import pytest

from tenderlens.operators.raw_objects import infer_columns
from tenderlens.plans.archiving import archive_raw
from tenderlens.plans.crawler import Crawler, count_records_per_partition
from tenderlens.plans.lake import Lake
from tenderlens.plans.raw_history import RawHistory
from tenderlens.plans.routing import route_raw_objects
from tenderlens.sources import crowded_folders, files, landing, raw_folder
from tenderlens.sources.tables import read_input
from tests.comparing import assert_rows, assert_same
from tests.samples import make_df, payload, make_raw_award
from tests.stops import stop_before_commit, stop_before_move

WRITTEN_AT = datetime(2026, 5, 5, 10)


def shard_folder(day):
    return f"year=2026/month=05/day={day:02}/shard=s1"


def write_lines(root, path, *lines):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text("\n".join(lines), encoding="utf-8")


def objects(spark, *bodies):
    rows = [
        (f"{shard_folder(5)}/{i}.json", WRITTEN_AT, body)
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, rows, "raw_objects")


def test_corrupt_objects_are_quarantined_with_their_content(spark, tmp_path):
    routed = route_raw_objects(
        objects(spark, payload(_origin="of another kind"), '{"cut', None), str(tmp_path)
    )
    assert_rows(routed.accepted.select("contract_id"), [("C1",)])
    expected = [
        (f"{shard_folder(5)}/1.json", '{"cut'),
        (f"{shard_folder(5)}/2.json", None),
    ]
    assert_rows(routed.rejected.select("object_key", "body"), expected)


def test_inferred_types_are_compatible_with_all_field_values(spark):
    bodies = [
        '{"whole": 1, "wide": 9223372036854775808, "power": 1e3, "quoted": "1", "twice": "x", "twice": 2, "mix": 1}',
        '{"whole": -0, "Whole": true, "quoted": "{\\"a\\": \\"\\\\", "never": null, "mix": [], "inner": {"whole": ""}}',
    ]
    expected = {
        "whole": ("bigint", 2),
        "Whole": ("boolean", 1),
        "wide": ("double", 1),
        "power": ("double", 1),
        "quoted": ("string", 2),
        "twice": ("bigint", 1),
        "never": ("string", 1),
        "mix": ("string", 2),
        "inner": ("struct", 1),
    }
    inferred_columns = infer_columns(objects(spark, *bodies)).collect()
    assert {
        row.column_name: (row.data_type, row.present_count) for row in inferred_columns
    } == expected


def test_compaction_preserves_records_and_object_keys(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    landing.compact_objects(
        objects(
            spark, payload(), payload(), '{\n"contract_id": "C2"\n}', "[\n{}\n]", None
        ),
        raw_dir,
    )
    records_df = raw_folder.read_records(spark, raw_dir)

    expected = [
        (f"{shard_folder(5)}/{i}.json", contract_id)
        for i, contract_id in enumerate(["C1", "C1", "C2"])
    ]
    assert_rows(
        records_df.filter("NOT is_corrupt").select("object_key", "contract_id"),
        expected,
    )
    assert_rows(
        records_df.filter("is_corrupt").select("object_key"),
        [(f"{shard_folder(5)}/{i}.json",) for i in (3, 4)],
    )
    assert raw_folder.list_files(spark, raw_dir).count() == 1


def test_external_files_get_unique_key_per_line(spark, tmp_path):
    write_lines(tmp_path, f"{shard_folder(5)}/single.json", payload())
    write_lines(
        tmp_path,
        f"{shard_folder(6)}/lines.json",
        payload(),
        payload(),
        payload(contract_id="C2"),
    )
    write_lines(tmp_path, "uploads/stray.json", payload())

    keys = [
        row.object_key
        for row in raw_folder.read_records(spark, str(tmp_path)).collect()
    ]
    assert len(keys) == len(set(keys)) == 4
    pruned_df = raw_folder.read_records(
        spark, str(tmp_path), raw_folder.days_between(None, date(2026, 5, 6))
    )
    assert_rows(
        pruned_df.select("object_key", "landed_on"),
        [(f"{shard_folder(5)}/single.json", date(2026, 5, 5))],
    )
    assert len(pruned_df.inputFiles()) == 1


def test_empty_raw_dir_returns_no_records_and_missing_dir_raises(spark, tmp_path):
    assert_rows(raw_folder.read_records(spark, str(tmp_path)), [])
    with pytest.raises(FileNotFoundError):
        raw_folder.read_records(spark, str(tmp_path / "mistyped"))


def test_crawl_syncs_schema_and_partitions_and_is_idempotent(spark, tmp_path, database):
    old_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    write_lines(old_dir, f"{shard_folder(5)}/a.json", payload(retired=1, rating=1))
    write_lines(
        new_dir,
        f"{shard_folder(6)}/a.json",
        payload(rating=1.5, Day="x"),
        "<html>",
        payload(rating=2),
    )
    write_lines(new_dir, f"{shard_folder(7)}/a.json", '{"cut')
    write_lines(new_dir, "uploads/stray.json", payload())
    crawler = Crawler(spark, str(tmp_path / "catalog"))

    table = crawler.crawl(str(old_dir), database)
    assert_rows(spark.table(table).select("day", "retired", "rating"), [("05", 1, 1)])

    crawler.crawl(str(new_dir), database)
    assert_rows(
        spark.table(table).select("day", "retired", "rating"),
        [("06", None, 1.5), ("06", None, 2.0)],
    )
    assert spark.table(table).schema["retired"].metadata["comment"] == "deprecated"
    expected_changes = [
        (shard_folder(5), "deprecated"),
        (shard_folder(6), "added"),
        (shard_folder(7), "added"),
    ]
    assert_rows(
        crawler.partitions.read().select("partition_path", "change"), expected_changes
    )

    crawler.crawl(str(new_dir), database)
    for metadata_table in (crawler.columns, crawler.partitions):
        assert {row.change for row in metadata_table.read().collect()} == {"unchanged"}
    assert_rows(
        count_records_per_partition(spark, table).select("day", "record_count"),
        [("06", 2), ("07", 0)],
    )


def test_external_file_counts_as_one_record_only_if_single_json_object(
    spark, tmp_path, database
):
    valid_bodies = [
        payload(),
        json.dumps(json.loads(payload(nested=[{}, {}])), indent=0),
    ]
    corrupt_bodies = [
        "",
        f"[{payload()}, {payload()}]",
        f"[\n{payload()},\n{payload()}\n]",
    ]
    corrupt_bodies += [payload() + " junk", payload() + "\njunk"]
    for i, body in enumerate(valid_bodies + corrupt_bodies):
        write_lines(tmp_path / "raw", f"{shard_folder(5)}/{i}.json", body)
    write_lines(tmp_path / "raw", f"{shard_folder(6)}/empty.json")
    write_lines(
        tmp_path / "raw", "year=2026/month=5/day=05/shard=s1/stray.json", payload()
    )

    lake = Lake(spark, str(tmp_path), database)
    metrics = dict(lake.crawl_and_score("run").drop("unit").collect())
    assert (metrics["rows_read"], metrics["files_corrupt"]) == (2, 6)
    counts_df = count_records_per_partition(spark, f"`{database}`.`raw_awards`")
    assert_rows(counts_df.select("day", "record_count"), [("05", 2), ("06", 0)])
    assert spark.table(f"{database}.raw_awards").count() == 2


def test_wide_record_does_not_fail_runs_and_unmapped_fields_are_reported(
    spark, tmp_path, database
):
    wide_payload = payload(Source="x", **{f"field{i:05}": i for i in range(10_001)})
    write_lines(tmp_path / "raw", f"{shard_folder(5)}/wide.json", wide_payload)
    write_lines(
        tmp_path / "raw",
        f"{shard_folder(5)}/usual.json",
        payload(usual=1),
        payload(usual=2),
    )
    lake = Lake(spark, str(tmp_path), database)
    lake.crawler.extra_columns = 20
    for run_id in ("first", "next"):
        assert (
            dict(lake.crawl_and_score(run_id).drop("unit").collect())["rows_scored"]
            == 3
        )

    raw_df = spark.table(f"{database}.raw_awards")
    assert_rows(
        raw_df.selectExpr(
            "sum(usual)", "max(get_json_object(_record, '$.field10000'))"
        ),
        [(3, "10000")],
    )
    reason_counts_df = lake.crawler.fields_without_column().groupBy("reason").count()
    assert_rows(reason_counts_df, [("name_taken", 1), ("too_many_fields", 9982)])


def test_scheduled_run_parses_only_changed_day_partitions(spark, tmp_path, database):
    raw_dir = tmp_path / "raw"
    lake = Lake(spark, str(tmp_path), database)
    for day in (5, 6, 7):
        write_lines(
            raw_dir, f"{shard_folder(day)}/a.json", payload(contract_id=f"day {day}")
        )
    lake.crawl_and_score("first")

    # Overwrite the file but preserve its mtime: the new ID appears only if the job rereads it.
    processed_file = raw_dir / shard_folder(5) / "a.json"
    mtime_ns = processed_file.stat().st_mtime_ns
    processed_file.write_text(payload(contract_id="reread"))
    os.utime(processed_file, ns=(mtime_ns, mtime_ns))
    write_lines(raw_dir, f"{shard_folder(6)}/b.json", payload(contract_id="new"))
    (raw_dir / shard_folder(7)).parent.rename(raw_dir / "year=2026/month=05/day=40")

    lake.crawl_and_score("second")
    expected = [("05", "day 5"), ("06", "day 6"), ("06", "new"), ("40", "day 7")]
    result_dfs = (
        lake.processed.read(),
        spark.table(f"{database}.contracts"),
        spark.read.parquet(lake.processed.root),
    )
    for df in result_dfs:
        assert_rows(df.selectExpr("substr(object_key, 24, 2)", "contract_id"), expected)


def test_archive_and_score_recovers_from_interrupted_move_without_loss_or_duplicates(
    spark, tmp_path, database
):
    raw_dir = tmp_path / "raw"
    lake = Lake(spark, str(tmp_path), database)
    old = {f"{shard_folder(5)}/a.json": payload(), f"{shard_folder(5)}/empty.json": ""}
    old |= {f"{shard_folder(6)}/a.json": "{cut"}
    recent = {f"{shard_folder(6)}/b.json": payload(award_amount=900)}
    for key, body in (old | recent | {"uploads/stray.json": payload()}).items():
        write_lines(raw_dir, key, body)
        os.utime(
            raw_dir / key,
            (datetime(2026, 5, 7, tzinfo=UTC).timestamp() - (key not in recent),) * 2,
        )

    as_of = date(2026, 5, 16)
    with stop_before_move("raw.superseded", after=1):
        lake.archive_and_score("run", as_of, age_days=10)
    metrics = dict(
        lake.archive_and_score("run", as_of, age_days=10).drop("unit").collect()
    )
    assert (metrics["rows_read"], metrics["files_corrupt"], metrics["score_1"]) == (
        2,
        2,
        1,
    )
    expected = [(key, "archive", as_of, body.encode()) for key, body in old.items()]
    assert_rows(
        lake.history.inventory(),
        expected + [(key, "hot", None, body.encode()) for key, body in recent.items()],
    )
    assert sorted(
        str(path.relative_to(raw_dir)) for path in raw_dir.rglob("*.json")
    ) == ["uploads/stray.json", *recent]


def test_per_file_mtime_lookups_and_moves_run_on_executors(
    spark, tmp_path, monkeypatch
):
    raw_dir, driver_paths = tmp_path / "raw", []
    old_files = {
        f"{shard_folder(5)}/a.json": payload(),
        f"{shard_folder(5)}/no body+.json": "",
    }
    for key, body in old_files.items():
        write_lines(raw_dir, key, body)
        os.utime(
            raw_dir / key, (WRITTEN_AT.replace(tzinfo=UTC).timestamp() + 0.1234,) * 2
        )
    write_lines(raw_dir, f"{shard_folder(5)}/young.json", "")

    def make_spy(func):
        return lambda spark, path, *args: driver_paths.append(path) or func(
            spark, path, *args
        )

    for name in ("move", "modified_at"):
        monkeypatch.setattr(files, name, make_spy(getattr(files, name)))
    history = RawHistory(spark, str(raw_dir), str(tmp_path))
    history.archive_files(date(2026, 5, 16), age_days=10)

    archived_df = history.archive.read().select("object_key", "modified_at")
    assert_rows(
        archived_df,
        [(key, WRITTEN_AT.replace(microsecond=123_000)) for key in old_files],
    )
    assert [path.name for path in raw_dir.rglob("*.json")] == ["young.json"]
    assert not [path for path in driver_paths if path.endswith(".json")]


def test_many_small_files_are_archived_without_file_source_scan(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    keys = [f"{shard_folder(5 + i % 2)}/{i}.json" for i in range(2100)]
    for key in keys:
        write_lines(raw_dir, key, key)
    old_keys = {*keys[::2], keys[1]}
    for key in old_keys:
        os.utime(raw_dir / key, (WRITTEN_AT.replace(tzinfo=UTC).timestamp(),) * 2)
    for read in (
        raw_folder.list_files,
        raw_folder.timed_files,
        raw_folder.read_objects,
    ):
        assert not [
            path
            for path in read(spark, str(raw_dir)).inputFiles()
            if path.endswith(".json")
        ]

    history = RawHistory(spark, str(raw_dir), str(tmp_path))
    history.archive_files(date(2026, 5, 16), age_days=10)
    expected = [
        (key, "archive" if key in old_keys else "hot", key.encode()) for key in keys
    ]
    assert_rows(history.inventory().drop("archived_on"), expected)


def test_distributed_listing_and_reads_match_file_source_scan(
    spark, tmp_path, monkeypatch
):
    names = [
        "a.json",
        "b c+é.json",
        "%5Fd%2Fe.json",
        "_f=1",
        "_hidden",
        ".hidden",
        "g._COPYING_",
        "deeper/h.json",
    ]
    for name in names:
        write_lines(tmp_path, f"{shard_folder(5)}/{name}", payload())
    for name in ("lines.json", f"packed_[1]_{'0' * 32}.json"):
        write_lines(
            tmp_path,
            f"{shard_folder(6)}/{name}",
            payload(),
            "{cut",
            payload(contract_id="C2"),
        )
    write_lines(tmp_path, f"{shard_folder(6)}/empty.json")
    (tmp_path / shard_folder(6) / "broken.json").write_bytes(b"\xff{")
    (tmp_path / shard_folder(6) / "small.json.gz").write_bytes(
        gzip.compress(payload().encode())
    )

    def collect_results():
        listing_dfs = (
            read(spark, str(tmp_path))
            for read in (raw_folder.list_files, raw_folder.timed_files)
        )
        objects_df = raw_folder.read_objects(spark, str(tmp_path))
        objects_df = objects_df.selectExpr(
            "object_key", "modified_at", "hex(body)", "place"
        )
        return [
            sorted(df.drop("address").collect(), key=str)
            for df in (*listing_dfs, objects_df)
        ]

    scan_results = collect_results()
    monkeypatch.setattr(crowded_folders, "MOST_SCANNED_FILES", 0)
    monkeypatch.setattr(crowded_folders, "_BATCH_FILES", 2)
    monkeypatch.setattr(crowded_folders, "_BATCH_BYTES", 100)
    assert collect_results() == scan_results


@pytest.mark.parametrize("mounted", [True, False])
def test_move_files_is_idempotent_and_never_overwrites(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(files, "_is_mounted", lambda spark, path: mounted)
    write_lines(tmp_path, "raw/a.json", "first")
    os.utime(tmp_path / "raw/a.json", (WRITTEN_AT.replace(tzinfo=UTC).timestamp(),) * 2)
    files_df = spark.sql("SELECT ? AS address", [f"file:{tmp_path}/raw/a.json"])
    assert_rows(
        files.get_modification_times(files_df, str(tmp_path)).select("modified_at"),
        [(WRITTEN_AT,)],
    )
    for _ in range(2):
        files.move_files(files_df, str(tmp_path / "shelf"), levels=2)
    assert not (tmp_path / "raw/a.json").exists()

    write_lines(tmp_path, "raw/a.json", "second")
    with pytest.raises(Exception, match="shelf/raw/a.json"):
        files.move_files(files_df, str(tmp_path / "shelf"), levels=2)
    assert [
        (tmp_path / path).read_text() for path in ("shelf/raw/a.json", "raw/a.json")
    ] == ["first", "second"]


def test_incremental_crawl_parses_only_changed_days_and_merges_schemas(
    spark, tmp_path, database
):
    raw_dir = tmp_path / "raw"
    write_lines(raw_dir, f"{shard_folder(5)}/a.json", payload(rating=1, offers=None))
    write_lines(raw_dir, f"{shard_folder(6)}/a.json", payload())
    crawler = Crawler(spark, str(tmp_path / "catalog"))
    crawler.crawl(str(raw_dir), database)

    # Overwrite the file but preserve its mtime: the new field appears only if the crawler rereads it.
    crawled_file = raw_dir / shard_folder(5) / "a.json"
    mtime_ns = crawled_file.stat().st_mtime_ns
    crawled_file.write_text(payload(reread=True))
    os.utime(crawled_file, ns=(mtime_ns, mtime_ns))
    write_lines(raw_dir, f"{shard_folder(6)}/b.json", payload(rating="good", offers=3))

    dtypes = dict(spark.table(crawler.crawl(str(raw_dir), database)).dtypes)
    assert (dtypes["rating"], dtypes["offers"], "reread" in dtypes) == (
        "string",
        "bigint",
        False,
    )


def test_archiving_has_no_loss_or_duplicates_after_interruption_and_later_runs(
    spark, tmp_path
):
    days = [date(2026, 3, 31), date(2026, 4, 1), date(2026, 4, 2), date(2026, 7, 9)]
    raw_df = make_df(
        spark,
        [
            make_raw_award(f"key{i}", amount="12d", landed_on=day)
            for i, day in enumerate(days)
        ],
        "raw_awards",
    )
    tier_dirs = (str(tmp_path / "archive"), str(tmp_path / "hot"))

    with stop_before_commit("hot"):
        archive_raw(raw_df, *tier_dirs, as_of=date(2026, 6, 30))
    tiers = archive_raw(raw_df, *tier_dirs, as_of=date(2026, 6, 30))
    assert_rows(
        tiers.inventory().select("landed_on", "tier"),
        zip(days, ["archive", "archive", "hot", "hot"]),
    )

    tiers = archive_raw(tiers.hot, *tier_dirs, as_of=date(2026, 7, 1))
    assert_rows(tiers.hot.select("landed_on"), [(days[-1],)])
    assert_same(tiers.archive.union(tiers.hot), raw_df)
    for df in (
        read_input(spark, tier_dirs[1], "raw_awards"),
        spark.read.parquet(tier_dirs[1]).drop("commit"),
    ):
        assert_same(df, tiers.hot)
