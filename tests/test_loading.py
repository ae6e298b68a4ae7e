"""Tests for the CSV-to-reports pipeline: export, validated load and recovery from interruption."""

import csv
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from milekeeper import cli
from milekeeper.errors import IntegrityError, SchemaError
from milekeeper.plans.loading import end_to_end, export
from milekeeper.plans.loading.load import load_table, load_tables
from milekeeper.plans.loading.warehouse import query_tables
from milekeeper.plans.reports.suite import REPORTS, publish_reports
from milekeeper.schema import FEEDS, LOYALTY
from milekeeper.sources.csv import NULL_TOKEN
from milekeeper.sources.store import Store
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    create_input_df,
    make_member,
    run_duckdb_query,
    collect_sorted_rows,
)
from tests.worked_example import HEADERS, write_csv_files

CONFLICTING_ENTRIES = ",TOWN,Sent later\n,Blank,\n"


def stop(*_, **__):
    raise InterruptedError


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loading")
    raw_dir = write_csv_files(base_dir / "raw", dictionary=CONFLICTING_ENTRIES)
    counts_df = export.clean_and_export(spark, raw_dir, str(base_dir / "clean"))
    assert dict(counts_df.collect()) == {
        "loyalty": 6,
        "activity": 5,
        "calendar": 2,
        "dictionary": 6,
    }
    return str(base_dir / "clean")


def test_load_rejects_rows_with_first_validation_error(spark, clean, tmp_path):
    for _ in range(2):
        outcomes_df = load_tables(
            spark, clean, str(tmp_path / "typed tables"), "loading_test"
        )
    assert collect_sorted_rows(outcomes_df) == [
        ("activity", "loaded", 4),
        ("activity", "no_member", 1),
        ("calendar", "loaded", 1),
        ("calendar", "null_value", 1),
        ("dictionary", "duplicate_key", 1),
        ("dictionary", "loaded", 4),
        ("dictionary", "null_value", 1),
        ("loyalty", "loaded", 5),
        ("loyalty", "null_value", 1),
    ]
    rejected_df = Store(spark, str(tmp_path / "typed tables")).read(
        "refused_dictionary"
    )
    assert collect_sorted_rows(rejected_df, "field") == [("Blank",), ("TOWN",)]
    assert spark.table("loading_test.loyalty").columns == LOYALTY.columns
    assert (
        spark.sql("SELECT * FROM loading_test.loyalty WHERE city = 'MONTRÉAL'").count()
        == 1
    )
    assert collect_sorted_rows(
        spark.sql("SELECT sum(distance) FROM loading_test.activity")
    ) == [(3404,)]

    query = """SELECT city, m.loyalty_number, a.loyalty_number
        FROM loyalty m LEFT JOIN activity a ON a.distance < 0 WHERE city = 'montreal'"""
    new_session_df = query_tables(
        spark.newSession(), str(tmp_path / "typed tables"), query
    )
    assert new_session_df.dtypes == [
        ("city", "string"),
        *[("loyalty_number", "bigint")] * 2,
    ]
    assert new_session_df.count() == 1


def test_sql_requires_completed_load(clean, tmp_path):
    for store_dir in (clean, str(tmp_path / "nothing")):
        with pytest.raises(FileNotFoundError, match="no finished load"):
            cli.main(["sql", store_dir, "SELECT * FROM loyalty"])


def test_plain_csv_reader_sees_only_latest_export_at_stable_path(spark, tmp_path):
    raw_dir = write_csv_files(tmp_path / "raw")
    output_dir = tmp_path / "clean"
    export.clean_and_export(spark, raw_dir, str(output_dir))
    calendar_csv = f"{HEADERS['calendar']},Is Holiday,2\n2020-01-01,,,, yes ,NA\n"
    (Path(raw_dir) / "calendar.csv").write_text(calendar_csv)
    export.clean_and_export(
        spark, raw_dir, str(output_dir), extra_calendar_columns=True
    )

    def read_records(table):
        texts = [file.read_text() for file in (output_dir / table).rglob("*.csv")]
        return [
            record for text in texts for record in csv.DictReader(text.splitlines(True))
        ]

    assert len(read_records("loyalty")) == 6
    assert [(row["is_holiday"], row["2"]) for row in read_records("calendar")] == [
        ("yes", NULL_TOKEN)
    ]
    assert len(Store(spark, str(output_dir)).superseded_folders()) == 5


def test_edge_case_export_and_load_match_reference_queries(spark, awkward, tmp_path):
    for feed in FEEDS:
        columns = ", ".join(feed.columns)
        records = run_duckdb_query(
            awkward, f"SELECT {columns} FROM raw_{feed.name} ORDER BY row_id"
        )
        with (tmp_path / f"{feed.name}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file, lineterminator="\n").writerows(
                [feed.headers, *records.fetchall()]
            )

    export.clean_and_export(spark, str(tmp_path), f"{tmp_path}/clean")
    outcomes_df = load_tables(
        spark, f"{tmp_path}/clean", f"{tmp_path}/tables", "awkward_test"
    )

    export_store = Store(spark, f"{tmp_path}/clean")
    reference_queries = {
        table: f"clean_{table}" for table in ("activity", "calendar", "dictionary")
    }
    reference_queries |= {
        "loyalty": "clean_members",
        "cleaning_audit": "cleaning_audit",
    }
    for table, query_name in reference_queries.items():
        clean_rows = get_expected_rows(awkward, query_name).fetchall()
        expected = [
            [None if value == NULL_TOKEN else value for value in row]
            for row in clean_rows
        ]
        assert_same_rows(export_store.read(table).collect(), expected)
    assert_same_rows(
        outcomes_df.collect(), get_expected_rows(awkward, "load_outcomes").fetchall()
    )


def test_strict_load_publishes_nothing_if_any_row_is_rejected(spark, clean, tmp_path):
    with pytest.raises(IntegrityError, match="no_member"):
        load_tables(spark, clean, str(tmp_path), "strict_test", strict=True)
    assert Store(spark, str(tmp_path)).tables == []


def test_deduplication_ignores_invalid_rows_and_runs_in_one_pass(
    unbroadcast, tmp_path, monkeypatch
):
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        write_plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    input_rows = [
        make_member(1, city="x" * 101),
        make_member(1, salary=-1),
        make_member(1),
        make_member(1),
    ]
    indexed_rows = [
        row | {"postal_code": str(index)} for index, row in enumerate(input_rows)
    ]
    members_df = create_input_df(unbroadcast, "loaded_members", indexed_rows)
    store = Store(unbroadcast, str(tmp_path))
    load_table(
        store, LOYALTY, members_df.selectExpr("*", "bigint(postal_code) AS row_id")
    )

    assert sum("duplicate_key" in plan for plan in write_plans) == 1
    assert collect_sorted_rows(store.read("loyalty"), "postal_code") == [("2",)]
    assert collect_sorted_rows(
        store.read("refused_loyalty"), "postal_code", "outcome"
    ) == [
        ("0", "out_of_bounds"),
        ("1", "failed_check"),
        ("3", "duplicate_key"),
    ]


def test_export_writes_nothing_if_activity_is_orphaned(spark, tmp_path, monkeypatch):
    single_member_df = create_input_df(spark, "loaded_members", [make_member(1)])
    monkeypatch.setattr(export, "clean_members", lambda _: single_member_df)
    with pytest.raises(IntegrityError):
        export.clean_and_export(
            spark, write_csv_files(tmp_path / "raw"), str(tmp_path / "clean")
        )
    assert not (tmp_path / "clean").exists()


def test_reports_validate_input_schema(spark, tmp_path):
    members_df = create_input_df(spark, "loaded_members", [make_member(1)])
    activity_df = create_input_df(spark, "loaded_activity", [])
    with pytest.raises(SchemaError, match="clv is double"):
        publish_reports(
            members_df.withColumn("clv", members_df.clv * 1.0),
            activity_df,
            str(tmp_path),
        )


def test_pipeline_resumes_after_interruption_and_detects_changed_input(
    spark, tmp_path, monkeypatch
):
    raw_dir = write_csv_files(tmp_path / "raw")
    output_dir = str(tmp_path / "output")

    def get_releases():
        return [
            Store(spark, f"{output_dir}/{name}").release
            for name in ("clean", "tables", "reports")
        ]

    def run_and_get_top_distance():
        reports_df = end_to_end.raw_to_reports(
            spark, raw_dir, output_dir, "resume_test"
        )
        predicate = (
            "report = 'top_members' AND row_position = 1 AND measure = 'total_distance'"
        )
        return reports_df.filter(predicate).first().measure_value

    for step, expected_releases in (
        ("load_tables", [1, 0, 0]),
        ("write_reports", [1, 1, 0]),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(end_to_end, step, stop)
            run_and_get_top_distance()
        assert get_releases() == expected_releases
    assert [run_and_get_top_distance(), run_and_get_top_distance(), get_releases()] == [
        2500,
        2500,
        [1, 1, 1],
    ]

    report_store = Store(spark, f"{output_dir}/reports")
    assert report_store.tables == sorted(report.name for report in REPORTS)
    assert report_store.notes["row_counts"]["top_members"] == 3

    activity_path = Path(raw_dir) / "activity.csv"
    original_stat = activity_path.stat()
    activity_path.write_text(activity_path.read_text().replace(",500,", ",700,"))
    os.utime(activity_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert [run_and_get_top_distance(), get_releases()] == [2700, [2, 2, 2]]


@pytest.mark.parametrize("name", ["cohort_churn", "member_summary"])
def test_cli_publishes_job_output(spark, awkward, tmp_path, capsys, name):
    cli.main(["job", name, awkward, "--output", str(tmp_path)])
    store = Store(spark, str(tmp_path))
    assert_same_rows(
        store.read(name).collect(), get_expected_rows(awkward, name).fetchall()
    )
    cli.main(["show", str(tmp_path)])
    assert store.folders(name)[0] in capsys.readouterr().out


def test_cli_loads_merges_and_reports(spark, clean, tmp_path, capsys):
    tables_dir = str(tmp_path / "tables")
    reports_dir = str(tmp_path / "reports")
    new_extract_dir = write_csv_files(
        tmp_path / "raw", activity="5,2019,7,3,7777,0,0,0\n"
    )
    cli.main(["load", clean, tables_dir, "--namespace", "cli_test"])
    cli.main(["merge", new_extract_dir, tables_dir])
    assert spark.table("cli_test.activity").count() == 5

    cli.main(["report", tables_dir, reports_dir])
    capsys.readouterr()
    cli.main(["show", reports_dir, "top_members", "--rows", "1"])
    assert "7777" in capsys.readouterr().out
