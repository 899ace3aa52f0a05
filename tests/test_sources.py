"""Tests for CSV, date-partitioned Parquet, versioned tables and the landing zone. Malformed input is synthetic."""

import csv
import io
import shutil
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse import tables
from tallyhouse.functions.csv_text import (
    is_complete_record,
    split_fields,
    parse_typed_value,
)
from tallyhouse.plans.deliveries.loads import load_by_position
from tallyhouse.sources import landing
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.parquet import (
    overwrite_by_date,
    read_date_partitions,
    read_table,
    replace_dates,
)
from tallyhouse.sources.versioned import UpsertTable
from tallyhouse.tables import (
    DATE,
    INT,
    LANDING_LINES_SCHEMA,
    ORDERS,
    STRING,
    SchemaMismatch,
    columns,
    require_schema,
)
from tests.builders import day, file_lines, files_below, frame, parse_timestamp
from tests.comparison import assert_rows

EDGE_CASE_CHARS = 'ab ,"\\#\té😀'
DATED_SCHEMA = columns(order_date=DATE, value=INT)
KEYED_SCHEMA = columns(key=STRING, value=INT)

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@few_examples
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(EDGE_CASE_CHARS + "\r\n", max_size=5)] * 2),
        min_size=40,
    )
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    schema = columns(first=STRING, last=STRING)
    write_csv(frame(spark, schema, rows), path)
    assert_rows(read_csv(spark, path, schema), rows)


@pytest.mark.parametrize("last_value", ["end", "two\nlines"])
def test_large_csv_is_split_into_partitions_despite_multiline_values(
    spark, tmp_path, configure, last_value
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    large = [*((f'say "{i}", ', i) for i in range(200)), (last_value, 200)]
    small = [("a\nb", -1)]
    for name, rows in {"large.csv": large, "small.csv": small}.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows([KEYED_SCHEMA.names, *rows])
    result = read_csv(spark, str(tmp_path), KEYED_SCHEMA)
    assert_rows(result, large + small)
    assert (
        result.where("value >= 0").select(F.spark_partition_id()).distinct().count() > 4
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text(EDGE_CASE_CHARS, max_size=4), min_size=1, max_size=5),
        min_size=40,
    )
)
def test_split_fields_parses_stdlib_csv_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = frame(spark, "line string", zip(buffer.getvalue().splitlines()))
    expected = [([field or None for field in fields],) for fields in records]
    assert_rows(lines.select(split_fields(F.col("line"))), expected)


def test_is_complete_record_rejects_only_unclosed_quoted_fields(spark):
    complete = ["", "a,,b", '5" disk,"a ""b"", c"', '""', ",".join(['"x"'] * 50_000)]
    unclosed = ['"', 'a,"b', 'a,"b"",c', '5" disk,"and']
    lines = frame(spark, "line string", zip(complete + unclosed))
    assert_rows(lines.where(is_complete_record(F.col("line"))), zip(complete))


def test_split_fields_handles_very_long_quoted_field(spark):
    lines = frame(spark, "line string", [('a,"' + 'x"",' * 100_000 + '",b',)])
    assert_rows(
        lines.select(split_fields(F.col("line"))), [(["a", 'x",' * 100_000, "b"],)]
    )


@pytest.mark.parametrize(
    ("declared", "good", "bad"),
    [
        (
            DATE,
            {"2024-02-29": parse_timestamp("2024-02-29")},
            ["2025-02-29", "2025-1-5", "0000-01-01", "2025-01-05\n", "2025"],
        ),
        (
            INT,
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "1.0", "+1", " 1", "٣"],
        ),
        (
            tables.DOUBLE,
            {"-0.50": -0.5, "3": 3.0},
            ["1e3", "NaN", "Infinity", ".5", "5.", "1d"],
        ),
    ],
)
def test_parse_typed_value_accepts_only_strict_formats(spark, declared, good, bad):
    input_df = frame(spark, "text string", zip([*good, *bad]))
    result = input_df.withColumn("value", parse_typed_value(F.col("text"), declared))
    assert_rows(result, [*good.items(), *((text, None) for text in bad)])


def test_schema_mismatch_reports_every_difference(spark):
    mismatched_df = frame(spark, "value string, extra int", [])
    with pytest.raises(
        SchemaMismatch,
        match="key is missing; extra is unexpected; value is string, not int",
    ):
        require_schema(mismatched_df, KEYED_SCHEMA, "table")
    with pytest.raises(SchemaMismatch, match="columns come as value, key"):
        require_schema(frame(spark, "value int, key string", []), KEYED_SCHEMA, "table")


def test_overwrite_by_date_removes_stale_partitions_in_dynamic_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    overwrite_by_date(
        frame(spark, DATED_SCHEMA, [("2025-01-01", 1), (None, 2)]), str(tmp_path)
    )
    overwrite_by_date(frame(spark, DATED_SCHEMA, [("2025-01-02", 3)]), str(tmp_path))
    assert [path.name for path in tmp_path.glob("order_date=*")] == [
        "order_date=2025-01-02"
    ]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_dates_overwrites_or_drops_only_target_partitions(
    spark, tmp_path, configure, mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": mode})
    existing_rows = [("2025-01-01", 1), ("2025-01-02", 2), ("2025-01-03", 3), (None, 4)]
    overwrite_by_date(frame(spark, DATED_SCHEMA, existing_rows), str(tmp_path))
    untouched_files = files_below(tmp_path / "order_date=2025-01-01")
    dates = [day("2025-01-02"), day("2025-01-03"), day("2025-01-09"), None]
    replace_dates(
        frame(spark, DATED_SCHEMA, [("2025-01-02", 20)]), str(tmp_path), dates
    )
    assert_rows(
        read_table(spark, str(tmp_path), DATED_SCHEMA),
        [(day("2025-01-01"), 1), (day("2025-01-02"), 20)],
    )
    assert files_below(tmp_path / "order_date=2025-01-01") == untouched_files
    assert len(list(tmp_path.glob("order_date=*"))) == 2


def test_replace_dates_handles_pre_gregorian_dates(spark, tmp_path):
    dates = [day("0202-03-01"), day("1582-10-10")]
    overwrite_by_date(
        frame(spark, DATED_SCHEMA, [(date, 1) for date in dates]), str(tmp_path)
    )
    replace_dates(
        frame(spark, DATED_SCHEMA, [(date, 2) for date in dates]), str(tmp_path), dates
    )
    assert_rows(
        read_date_partitions(spark, str(tmp_path), DATED_SCHEMA, [*dates, None]),
        [(date, 2) for date in dates],
    )


def test_upserts_update_and_delete_by_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], snapshot_every=2)
    commits = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {"b": -1},
        {None: 3},
        {"b": 4, "a": -1},
        {},
        {"c": 5},
    ]
    expected = {}
    for changes in commits:
        table.commit(
            frame(spark, KEYED_SCHEMA, changes.items()), removed=F.col("value") < 0
        )
        expected |= changes
        assert_rows(
            table.read(), [(key, value) for key, value in expected.items() if value > 0]
        )
    assert_rows(table.read(before=2), [("a", 2), ("b", 1), (None, 1)])
    assert_rows(
        table.read(among=frame(spark, "key string", [(None,), ("a",)])), [(None, 3)]
    )
    assert not any("version=0" in path for path in table.read().inputFiles())


def test_deleting_superseded_versions_preserves_table_contents(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        KEYED_SCHEMA,
        ["key"],
        snapshot_every=2,
        sorted_by=["value"],
    )
    for version in range(7):
        table.commit(
            frame(spark, KEYED_SCHEMA, [(f"k{version}", version), ("hot", version)])
        )
        for version_dir in table.superseded():
            shutil.rmtree(version_dir)
    assert len(list(tmp_path.glob("*/version=*"))) == 2
    table.commit(frame(spark, KEYED_SCHEMA, [("k6", 6), ("hot", 6)]), version=6)
    assert_rows(
        table.read(), [*((f"k{version}", version) for version in range(7)), ("hot", 6)]
    )


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    table.commit(frame(spark, KEYED_SCHEMA, [("a", 1)]))
    table.commit(frame(spark, KEYED_SCHEMA, [("a", 2), ("b", 2)]))
    (tmp_path / "changes/version=1/_SUCCESS").unlink()
    assert_rows(table.read(), [("a", 1)])
    table.commit(frame(spark, KEYED_SCHEMA, [("a", 3)]))
    assert_rows(table.read(), [("a", 3)])


def test_reconcile_writes_only_differences(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    table.commit(
        frame(
            spark,
            KEYED_SCHEMA,
            [("same", None), ("changed", 1), ("gone", 1), ("outside", 1)],
        )
    )
    keys_df = frame(spark, "key string", zip(["same", "changed", "gone", "new"]))
    table.reconcile(
        frame(spark, KEYED_SCHEMA, [("same", None), ("changed", None), ("new", 2)]),
        table.read(among=keys_df),
    )
    assert_rows(
        table.changes(1).drop("version"),
        [("changed", None, False), ("gone", 1, True), ("new", 2, False)],
    )
    assert_rows(
        table.read(), [("same", None), ("changed", None), ("new", 2), ("outside", 1)]
    )


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, configure, many_partitions
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    long_file = [f"line {n}" if n % 9 else "" for n in range(300)]
    contents = {"orders/2025-10-01/a+b 1%.csv": long_file, "payments/b.csv": ["x"]}
    landing_dir = tmp_path / "landing area"
    for name, lines in contents.items():
        (landing_dir / name).parent.mkdir(parents=True)
        (landing_dir / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, number, line)
        for name, lines in contents.items()
        for number, line in enumerate(lines, 1)
    ]
    assert_rows(landing.read_lines(spark, str(landing_dir)), expected)


def test_restore_files_writes_header_to_each_part_file(spark, tmp_path):
    name = "orders/2025-10-01/export.csv"
    ids = [f"O{i}" for i in range(25)]
    landing.restore_files(
        frame(spark, LANDING_LINES_SCHEMA, file_lines(name, "id", *ids)),
        ORDERS,
        str(tmp_path),
        10,
    )
    parts = [path.read_text().splitlines() for path in Path(tmp_path).rglob("part-*")]
    assert [lines[0] for lines in parts] == ["id"] * 3
    loaded_df = load_by_position(spark, str(tmp_path), ORDERS)
    assert_rows(loaded_df.select("file_name", "order_id"), [(name, key) for key in ids])
    assert_rows(
        landing.read_lines(spark, str(tmp_path)),
        [(name, *line) for line in enumerate(["id", *ids], 1)],
    )


def test_whitespace_header_does_not_drop_first_data_row(spark, tmp_path):
    landing.restore_files(
        frame(spark, LANDING_LINES_SCHEMA, file_lines("orders/a.csv", "\t", "O1")),
        ORDERS,
        str(tmp_path),
    )
    assert_rows(
        load_by_position(spark, str(tmp_path), ORDERS).select("order_id"), [("O1",)]
    )
