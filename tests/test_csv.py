"""Test CSV reading and writing against Python's `csv` module. The malformed text is synthetic."""

import csv
import io
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.errors import PySparkException

from milekeeper.errors import IntegrityError, SchemaError
from milekeeper.plans.intake import files, queries
from milekeeper.plans.loading.roundtrip import export_verified
from milekeeper.schema import ACTIVITY_FEED, DICTIONARY_FEED, FEEDS
from milekeeper.sources import lines as line_reader
from milekeeper.sources import store as stores
from milekeeper.sources.csv import locate_feeds, read_feed
from milekeeper.sources.lines import CsvFiles
from milekeeper.sources.store import Store
from tests.support import (
    create_input_df,
    make_member,
    collect_sorted_rows,
    write_tables,
)
from tests.worked_example import HEADERS


@pytest.fixture(scope="module")
def tiny_splits(spark):
    """Return a session that splits even a few kilobytes of input into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 600)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def random_records(num_records, num_columns, seed=0):
    rng = random.Random(seed)
    tokens = ["a", "é", ",", '"', "\n", "\n\n", "\r\n", "\\", " ", "#", "NA"]
    return [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(num_columns)]
        for _ in range(num_records)
    ]


def read_dictionary(session, input_dir, **options):
    return read_feed(CsvFiles(session, str(input_dir)), DICTIONARY_FEED, **options)


def to_csv_text(records, line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    return buffer.getvalue()


@pytest.mark.parametrize("session", ["spark", "tiny_splits"])
def test_read_feed_preserves_values_and_order_across_files(request, session, tmp_path):
    records = random_records(300, 3)
    records_by_file = {
        "a b+é.csv": records[:20],
        "a-2.csv": [],
        "b.csv": records[20:250],
        "c": records[250:],
    }
    for file_name, file_records in records_by_file.items():
        rows = [
            ["Extra", "FIELD", " Table", "Description"],
            *[["x", f, t, d] for t, f, d in file_records],
        ]
        (tmp_path / file_name).write_bytes(f"\ufeff{to_csv_text(rows)}\n".encode())

    feed_df = read_dictionary(request.getfixturevalue(session), tmp_path)
    assert [
        [cell or "" for cell in row[1:]] for row in collect_sorted_rows(feed_df)
    ] == records


@pytest.mark.parametrize("session", ["spark", "tiny_splits"])
def test_read_feed_supports_crlf_line_endings(request, session, tmp_path):
    records = random_records(200, 3, seed=1)
    text = '\ufeff"Table",Field,Description\r\n' + to_csv_text(records, "\r\n")
    (tmp_path / "large.csv").write_bytes(text.encode())
    feed_df = read_dictionary(request.getfixturevalue(session), tmp_path)
    assert [
        [cell or "" for cell in row[1:]] for row in collect_sorted_rows(feed_df)
    ] == records


VALID_CSV_PREFIX = "Table,Field,Description\n" + "a,b,c\n" * 150
VALID_RECORDS = [("a", "b", "c")] * 150

# Each case pairs file contents with the expected rows or error. "|" is a placeholder for CRLF.
EDGE_CASE_FILES = {
    "unclosed": (
        [VALID_CSV_PREFIX + 't,a,"oops\n' + "a,b,c\n" * 3],
        (IntegrityError, "line 152"),
    ),
    "stray": ([VALID_CSV_PREFIX + 't,a,5" disk\n'], (IntegrityError, "line 152")),
    "two strays": (
        [VALID_CSV_PREFIX + 't,a,5" disk\na,b,c\n' * 2],
        (IntegrityError, "line 152"),
    ),
    "paired strays": (
        [VALID_CSV_PREFIX + 't,a,5"x5" disk\n'],
        (PySparkException, "line 152"),
    ),
    "mixed endings": (
        [VALID_CSV_PREFIX, 'Table,Field,Description|t,a,"l1|l2"|'],
        [*VALID_RECORDS, ("t", "a", "l1\r\nl2")],
    ),
    "spellings": (
        [
            VALID_CSV_PREFIX,
            VALID_CSV_PREFIX.replace("Table", "Table "),
            '"\nTable",Field,Description',
        ],
        VALID_RECORDS * 2,
    ),
    "column orders": (
        [VALID_CSV_PREFIX, "Field,Table,Description\nb,a,c\n"],
        (SchemaError, "different"),
    ),
}


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["LF", "CRLF"])
@pytest.mark.parametrize("case", EDGE_CASE_FILES)
def test_edge_case_results_are_independent_of_split_size(
    spark, tiny_splits, tmp_path, case, ending
):
    file_contents, expected = EDGE_CASE_FILES[case]
    for index, text in enumerate(file_contents):
        (tmp_path / f"{index}.csv").write_bytes(
            text.replace("\n", ending).replace("|", "\r\n").encode()
        )

    def read_rows(session, ordered):
        return collect_sorted_rows(
            read_dictionary(session, tmp_path, ordered=ordered),
            *DICTIONARY_FEED.columns,
        )

    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(read_rows, *args)
            for args in product((spark, tiny_splits), (True, False))
        ]
    for future in futures:
        if isinstance(expected, list):
            assert future.result() == expected
        else:
            with pytest.raises(expected[0], match=expected[1]):
                future.result()


def test_single_line_records_are_not_staged_or_shuffled(tiny_splits, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(VALID_CSV_PREFIX + 't,a,"two\nlines"\n')
    feed_df = read_dictionary(tiny_splits, tmp_path, ordered=False)
    feed_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    staged_paths = [path for path in feed_df.inputFiles() if path.endswith(".parquet")]
    assert (feed_df.count(), tiny_splits.read.parquet(*staged_paths).count() < 10) == (
        151,
        True,
    )


def test_reads_multiline_records_above_broadcast_threshold(
    tiny_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_reader, "_BROADCAST_ROWS", 0)
    records = [*random_records(100, 3), ["a", "b", "\n" * 2000]]
    (tmp_path / "a.csv").write_bytes((VALID_CSV_PREFIX + to_csv_text(records)).encode())
    actual = [
        [cell or "" for cell in row[1:]]
        for row in collect_sorted_rows(read_dictionary(tiny_splits, tmp_path))
    ]
    assert actual == [*map(list, VALID_RECORDS), *records]


def test_missing_feed_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Table,Field\nTrips,Member\n")
    with pytest.raises(SchemaError, match="description"):
        read_dictionary(spark, tmp_path)


def test_feeds_are_identified_by_header(spark, tmp_path):
    file_names = ["Our People.csv", "Trips.CSV", "calendar.csv", "Notes.csv"]
    for name, header in zip(file_names, HEADERS.values()):
        (tmp_path / name).write_text(f"{header}\n")
    assert locate_feeds(spark, str(tmp_path), FEEDS) == [
        f"{tmp_path}/{name}" for name in file_names
    ]

    (tmp_path / "More Notes.csv").write_text(HEADERS["dictionary"])
    with pytest.raises(SchemaError, match="dictionary"):
        locate_feeds(spark, str(tmp_path), FEEDS)


def test_fingerprint_uses_integer_digests_and_is_order_sensitive(spark, tmp_path):
    (tmp_path / "a.csv").write_text(VALID_CSV_PREFIX + "t,a,1\nt,b,2\n")
    original_files = CsvFiles(spark, str(tmp_path))
    assert "decimal" not in original_files._notes.schema.simpleString()
    (tmp_path / "a.csv").write_text(VALID_CSV_PREFIX + "t,b,2\nt,a,1\n")
    assert CsvFiles(spark, str(tmp_path)).fingerprint() != original_files.fingerprint()


def test_fingerprint_depends_on_content_not_split_size(spark, tiny_splits, tmp_path):
    lines = [f"line {number}\n" for number in range(500)]
    (tmp_path / "a.csv").write_text("".join(lines))
    original_fingerprint = CsvFiles(spark, str(tmp_path)).fingerprint()
    assert CsvFiles(tiny_splits, str(tmp_path)).fingerprint() == original_fingerprint

    lines[10], lines[400] = lines[400], lines[10]
    (tmp_path / "a.csv").write_text("".join(lines))
    assert CsvFiles(spark, str(tmp_path)).fingerprint() != original_fingerprint


def test_export_writes_load_ready_csv(spark, tmp_path):
    members_df = create_input_df(
        spark, "loaded_members", [make_member(1, city='Old "A", B', clv="0.00")]
    )
    export_verified(Store(spark, str(tmp_path)), loyalty=members_df.coalesce(1))
    (csv_path,) = tmp_path.rglob("*.csv")
    assert csv_path.read_text().splitlines() == [
        ",".join(members_df.columns),
        '1,Farland,North,"Old ""A"", B",007,Female,College,50000.00,Single,Blue,0.00,Regular,'
        "2020-01-01,\\N",
    ]


def test_lossy_export_is_not_published(spark, tmp_path, monkeypatch):
    def write_trimmed_csv(df, output_dir):
        df.write.csv(output_dir, header=True, nullValue="\\N")

    monkeypatch.setattr(stores, "write_csv", write_trimmed_csv)
    members_df = create_input_df(
        spark, "loaded_members", [make_member(1, city=" padded ")]
    )
    with pytest.raises(IntegrityError):
        export_verified(Store(spark, str(tmp_path)), loyalty=members_df)
    assert Store(spark, str(tmp_path)).tables == []


def make_csv_file_rows(feed, *file_contents):
    return [
        {"file_id": file_id, "file_name": "f.csv", "feed": feed, "csv_text": text}
        for file_id, text in enumerate(file_contents)
    ]


def test_reads_megabyte_file_without_truncation(spark):
    records = [*random_records(20_000, 8), ['"' * 100_000, *"bcdefgh"]]
    text = f"{HEADERS['activity']}\n{to_csv_text(records)}"
    files_df = create_input_df(spark, "csv_files", make_csv_file_rows("activity", text))
    records_df = files.file_records(files.inspect_files(files_df), ACTIVITY_FEED)
    assert [
        list(row[1:])
        for row in collect_sorted_rows(records_df, "record_no", *ACTIVITY_FEED.columns)
    ] == records


def test_each_file_gets_first_matching_status(spark):
    header = HEADERS["activity"]
    expected = {
        f'\ufeff{header}\r\n\r\n""\n1,2,3,4,5,6,7,8,"9,\n"': ("ok", None, 2, 1, 1),
        header: ("ok", None, 0, 0, 0),
        f'{header}\n5" nail': ("malformed", None, None, None, None),
        f'{header}\n"a"b': ("malformed", None, None, None, None),
        "a,a\rb": ("malformed", None, None, None, None),
        "\ufeff\n": ("empty", None, None, None, None),
        None: ("empty", None, None, None, None),
        f"{header},": ("bad_header", None, None, None, None),
        "Year,YEAR": ("bad_header", None, None, None, None),
        header.replace("Year,Month", "When"): (
            "missing_columns",
            "month,year",
            None,
            None,
            None,
        ),
    }
    files_df = create_input_df(
        spark, "csv_files", make_csv_file_rows("activity", *expected)
    )
    status_df = files.count_records(files.inspect_files(files_df)).drop(
        "file_name", "feed", "csv_text"
    )
    assert [row[1:] for row in collect_sorted_rows(status_df)] == list(
        expected.values()
    )


def test_rejected_files_and_records_with_extra_fields_are_quarantined(spark, tmp_path):
    long_record = ",".join("x" * 17)
    input_files = make_csv_file_rows(
        "members", f"{HEADERS['members']}\n{long_record}\n5,Farland\n", '"cut'
    )
    output_dir = str(tmp_path / "output")
    records_df = queries.scan_member_files(
        spark, write_tables(tmp_path, csv_files=input_files), output_dir
    )

    store = Store(spark, output_dir)
    assert collect_sorted_rows(records_df, "record_no", "loyalty_number", "city") == [
        (2, 5, None)
    ]
    assert collect_sorted_rows(store.read("long_records")) == [(0, 1, long_record)]
    assert collect_sorted_rows(store.read("refused_files"), "status", "csv_text") == [
        ("malformed", '"cut')
    ]
