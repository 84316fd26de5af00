"""Test reloads from real CSV files, exports and databases. The invalid lines are synthetic."""

from __future__ import annotations

import gzip
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loginrisk import open_warehouse, schema, score_logins
from loginrisk.operators import quality
from loginrisk.plans import loading
from loginrisk.session import session_conf
from loginrisk.sources import landing
from loginrisk.sources.database import Database, get_configured_database
from loginrisk.sources.export import export_csv
from loginrisk.sources.store import Store
from loginrisk.sources.tables import conform_to_schema
from tests.golden import EXPECTED_SCORES, TABLES
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    frame,
    make_login,
    collect_rows,
    stopped_before_commit,
    write_tables,
)

LOGIN_HEADER = "event_id,user_id,event_timestamp,login_status"
VALID_EXTRACT = {
    "dim_user": ["user_id,username", "1,ann"],
    "dim_device": ["device_id,device_fingerprint"],
    "dim_location": ["location_id,latitude", "1,10"],
    "dim_application": ["application_id,app_name"],
    "fact_login_events": [
        LOGIN_HEADER,
        "1,1,2025-01-01 09:00:00,success",
        "2,,2025-01-01 10:00:00,failure",
    ],
}
INVALID_LINES = {
    "unreadable_shape": ("dim_user", "2"),
    "unreadable_type": ("fact_login_events", "3,1,yesterday,success"),
    "primary_key": ("fact_login_events", "1,1,2025-01-01 09:00:00,success"),
    "repeated_name": ("dim_user", "2,ann"),
    "missing_value": ("fact_login_events", "3,1,2025-01-01 09:00:00,"),
    "unknown_id": ("fact_login_events", "3,2,2025-01-01 09:00:00,success"),
    "too_long": ("dim_user", f"2,{'x' * 51}"),
    "overflow": ("dim_location", "2,1000"),
}


def write_extract(directory: Path, **extra_lines: str) -> str:
    directory.mkdir()
    for table, lines in VALID_EXTRACT.items():
        (directory / f"{table}.csv").write_text(
            "\n".join([*lines, extra_lines.get(table, "")])
        )
    return str(directory)


def test_reports_each_violation_type_in_isolation(spark):
    lines = [
        (load_no, table, "a.csv", line)
        for load_no, (invalid_table, invalid_line) in enumerate(
            [*INVALID_LINES.values(), (None, None)]
        )
        for table, valid_lines in VALID_EXTRACT.items()
        for line in valid_lines + [invalid_line] * (table == invalid_table)
    ]
    records = landing.read_landing_lines(
        frame(spark, schema.LANDING_LINES, [(n, *r) for n, r in enumerate(lines)])
    )
    violations = sorted(
        collect_rows(quality.summarize_violations(records).drop("records"))
    )
    assert violations == [
        (load_no, table, problem)
        for load_no, (problem, (table, _)) in enumerate(INVALID_LINES.items())
    ]


def test_only_valid_committed_load_replaces_tables(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    load_time = parse_timestamp("2025-03-09 02:30:00")

    def read_users() -> list[tuple]:
        return sorted(
            collect_rows(
                open_warehouse(spark, target).users.select("username", "created_at")
            )
        )

    assert loading.reload_from_csv(
        spark, write_extract(tmp_path / "first"), target, load_time=load_time
    ).accepted
    rejected = loading.reload_from_csv(
        spark, write_extract(tmp_path / "broken", dim_user='2,"open'), target
    )
    assert [row.problem for row in rejected.problems] == ["unreadable_shape"]
    quarantined = Store(spark, f"{target}/last_load").read(loading.MALFORMED_RECORDS)
    assert collect_rows(quarantined.select("line_id", "line", "reason")) == [
        (3, '2,"open', "shape")
    ]

    second_extract = write_extract(tmp_path / "second", dim_user="2,bob")
    with stopped_before_commit(target):
        loading.reload_from_csv(spark, second_extract, target)
    assert (
        len(list(Path(target).glob("dim_user/segment_id=*"))) == 3
    ), "the stop came after the tables were written"
    assert read_users() == [("ann", load_time)]
    loading.reload_from_csv(spark, second_extract, target, load_time=load_time)
    assert read_users() == [("ann", load_time), ("bob", load_time)]
    assert open_warehouse(spark, target).logins.count() == 2


def test_misnamed_file_rejects_load_without_truncating_tables(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    extract_dir = Path(write_extract(tmp_path / "extract"))
    (extract_dir / "NOTES.CSV").write_text("subject\nnothing to load\n")
    assert loading.reload_from_csv(
        spark, str(extract_dir), target, ignore_other_files=True
    ).accepted
    (extract_dir / "fact_login_events.csv").rename(
        extract_dir / "fact_login_events_2025.csv"
    )
    problems = loading.reload_from_csv(spark, str(extract_dir), target).problems
    assert [(Path(row.table_name).name, row.problem) for row in problems] == [
        ("fact_login_events", "no_file"),
        ("NOTES.CSV", "unmatched_file"),
        ("fact_login_events_2025.csv", "unmatched_file"),
    ]
    assert open_warehouse(spark, target).logins.count() == 2
    with pytest.raises(ValueError, match="fact_login_events_2025.csv"):
        loading.check_primary_keys(spark, str(extract_dir))


def test_rejects_directory_without_table_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("subject\nnothing to load\n")
    with pytest.raises(ValueError, match="no_file"):
        loading.warehouse_reload(spark, str(tmp_path), strict=True)


def test_discovers_files_by_name_and_numbers_lines_across_splits(spark, tmp_path):
    (tmp_path / "dim_user-big.csv").write_text(
        "user_id,username\n" + "".join(f"{n},u{n}\n" for n in range(2, 3000))
    )
    (tmp_path / "dim_user.csv").write_bytes(
        "\ufeffusername,user_id\r\nwindows,2\r\n\r\nü,4\r\n".encode()
    )
    (tmp_path / "dim_user").mkdir()
    (tmp_path / "dim_user" / "part-0.csv.gz").write_bytes(
        gzip.compress(b"user_id,username\n2,zipped")
    )
    (tmp_path / "dim_user_old.csv").write_text("user_id\n0\n")
    (tmp_path / "dim_user.csv.bak").write_text("user_id\n0\n")
    with session_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records = landing.read_csv_folder(spark, tmp_path)
    users = landing.to_typed_rows(records, schema.USERS).collect()
    expected_names = ["windows", "ü", "zipped", *[f"u{n}" for n in range(2, 3000)]]
    assert sorted(row.username for row in users) == sorted(expected_names)
    assert all(row.line_id == row.user_id for row in users)


def test_quarantined_record_preserves_source_file_and_line(spark, tmp_path):
    csv_lines = ["user_id,username", *[f"{n},u{n}" for n in range(40)], "broken"]
    landing_rows = [
        (1000 + 2 * n, 4, "dim_user", "a/b.csv", line)
        for n, line in enumerate(csv_lines)
    ]
    loading.warehouse_reload(
        spark,
        write_tables(tmp_path / "data", {schema.LANDING_LINES: landing_rows}),
        f"{tmp_path}/store",
    )
    quarantined = Store(spark, f"{tmp_path}/store/last_load").read(
        loading.MALFORMED_RECORDS
    )
    assert collect_rows(quarantined) == [(*landing_rows[-1], "shape")]


def test_export_replaces_previous_export_and_round_trips(spark, golden, tmp_path):
    export_dir = str(tmp_path / "exports")
    target = str(tmp_path / "warehouse")
    export_csv(golden.with_logins(golden.logins.limit(1)), export_dir)
    invalid_logins = frame(
        spark,
        schema.LOGINS,
        [
            make_login(98, "2026-01-01", status=""),
            make_login(99, "2026-01-01", user=404),
        ],
    )
    export_csv(golden.with_logins(golden.logins.union(invalid_logins)), export_dir)
    assert len(list(Path(export_dir).glob("exports/*"))) == 1
    with stopped_before_commit(f"{target}/views"):
        loading.csv_to_queue_run(spark, export_dir, target)
    queue = loading.csv_to_queue_run(spark, export_dir, target, length=3)
    assert collect_rows(queue.select("priority_rank", "username")) == [
        (1, "user6"),
        (2, "user33"),
        (3, "user16"),
    ]
    for table, df in open_warehouse(spark, target).tables():
        assert df.dtypes == [(field.name, field.type) for field in table.fields]
        assert_same_rows(df, TABLES[table])


def test_database_load_retries_on_duplicate_rows_and_scores_correctly(
    spark, golden, monkeypatch
):
    database = get_configured_database(spark)
    replace_rows = Database._replace_rows
    write_attempts = iter(
        [golden.with_logins(golden.logins.union(golden.logins)), golden]
    )
    monkeypatch.setattr(
        Database,
        "_replace_rows",
        lambda self, _: replace_rows(self, next(write_attempts).tables()),
    )
    assert database.load(golden) == {
        table.name: len(rows) for table, rows in TABLES.items()
    }
    scores = score_logins(database.read_warehouse(spark)).select(
        "event_id", "composite_score"
    )
    assert sorted(collect_rows(scores)) == sorted(EXPECTED_SCORES.items())


@contextmanager
def jvm_zone(spark, name: str):
    timezone_class = spark.sparkContext._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone(name))
    try:
        yield
    finally:
        timezone_class.setDefault(original_timezone)


def test_non_utc_jvm_preserves_dst_transition_timestamps_or_raises(spark, golden):
    timestamps = [
        "2025-03-09 02:30:00.000001",
        "2025-11-02 01:30:00",
        "2025-11-02 05:30:00",
        "2025-11-02 06:30:00",
    ]
    logins = [
        make_login(event_id, timestamp) for event_id, timestamp in enumerate(timestamps)
    ]
    warehouse = golden.with_logins(frame(spark, schema.LOGINS, logins))
    timestamp_db = get_configured_database(spark)
    text_db = get_configured_database(spark)
    with jvm_zone(spark, "UTC"):
        timestamp_db.load(warehouse)
    with jvm_zone(spark, "America/New_York"):
        text_db.load(warehouse)
        assert_same_rows(text_db.read(spark, schema.LOGINS), logins)
        with pytest.raises(RuntimeError, match="user.timezone=UTC"):
            timestamp_db.read(spark, schema.LOGINS)
        with pytest.raises(RuntimeError, match="user.timezone=UTC"):
            timestamp_db.load(golden)
    with jvm_zone(spark, "UTC"):
        assert_same_rows(timestamp_db.read(spark, schema.LOGINS), logins)


@pytest.mark.parametrize("supplied", [True, False])
def test_defaults_to_load_time_only_when_column_is_missing(spark, supplied):
    load_time = parse_timestamp("2025-06-15 00:00:00")
    users = spark.sql("SELECT 'ann' AS username, '7' AS user_id")
    conformed = conform_to_schema(
        users.withColumn("created_at", F.lit(None)) if supplied else users,
        schema.USERS,
        load_time,
    )
    assert collect_rows(conformed) == [
        (7, "ann", None, None, None, None if supplied else load_time)
    ]
