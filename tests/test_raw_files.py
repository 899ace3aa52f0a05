"""Test that reading raw CSV files never silently drops rows. The malformed lines are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators import ordered
from tallyhouse.plans.daily.notices import read_notices
from tallyhouse.plans.daily.processed import process_table
from tallyhouse.plans.daily.run import run_day
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.lines import MalformedCsv
from tallyhouse.sources.zones import read_processed
from tallyhouse.streaming.watch import run_stream
from tallyhouse.tables import INT, ORDERS, PAYMENTS, STRING, SchemaMismatch, columns
from tests.comparison import assert_rows
from tests.small_shop import RUN_DATE

ORDER_LINES = [
    ",".join(ORDERS.schema.names),
    *(f"O{n},C1,2025-09-01,placed,web,10.0,USD" for n in range(1000)),
]
UNCLOSED_QUOTE_LINE = 'OX,C1,2025-09-01,"placed,web,10.0,USD'
PAYMENT_HEADER = ",".join(PAYMENTS.schema.names)
NOTES_SCHEMA = columns(note=STRING, number=INT, remark=STRING)


def write(path, text):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("status", ["placed", '"two\nlines"'])
@pytest.mark.parametrize("endings", [("\r\n", "\n"), ("\n", "\r\n")])
def test_mixed_line_endings_and_blank_lines_do_not_drop_rows(
    spark, zones, endings, status
):
    lines = [*ORDER_LINES[:-1], "   ", "\t", ORDER_LINES[-1].replace("placed", status)]
    write(
        zones.raw_csv(ORDERS),
        "".join(line + endings[i > 500] for i, line in enumerate(lines)),
    )
    process_table(spark, "orders", zones)
    assert_rows(
        read_processed(spark, zones, ORDERS).groupBy("currency").count(),
        [("USD", 1000)],
    )


def test_unclosed_quote_fails_run_and_reports_line_number(spark, zones):
    write(
        zones.raw_csv(ORDERS),
        "\n".join([*ORDER_LINES[:11], UNCLOSED_QUOTE_LINE, *ORDER_LINES[11:]]),
    )
    with pytest.raises(MalformedCsv):
        run_day(spark, zones, RUN_DATE)
    notice = read_notices(spark, zones).where("table_name = 'orders'").first()
    assert (
        notice.outcome == "FAILURE"
        and "line 12 of" in notice.body
        and "orders.csv" in notice.body
    )


@pytest.mark.parametrize(
    ("later_line", "reason"),
    [
        (UNCLOSED_QUOTE_LINE, "not closed"),
        ('O1,C1,2025-09-01,placed,5",10.0,USD', "takes in"),
        ('",web,1,X\rO2', "carriage"),
    ],
)
def test_later_quote_does_not_mask_malformed_line(spark, tmp_path, later_line, reason):
    path = write(
        tmp_path / "orders.csv",
        "\n".join(
            [*ORDER_LINES[:3], UNCLOSED_QUOTE_LINE, *ORDER_LINES[3:9], later_line]
        ),
    )
    with pytest.raises(MalformedCsv, match=f"line 4 of .*{reason}"):
        read_csv(spark, path, ORDERS.schema)


def test_records_are_reassembled_across_file_splits(
    spark, tmp_path, configure, many_partitions, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    monkeypatch.setattr(ordered, "HOT_ROWS", 0)
    rng, buffer = random.Random(2), io.StringIO()
    rows = [
        ("".join(rng.choices('a,"\n\r', k=5)), n, "".join(rng.choices('b,"\n', k=3)))
        for n in range(300)
    ]
    rows.append(("long\n" * 500, 300, "x"))
    csv.writer(buffer).writerows([NOTES_SCHEMA.names, *rows])
    path = write(
        tmp_path / "a [1] 100%.csv", buffer.getvalue() + '5" disk,301,"and\nmore"\n'
    )
    assert_rows(
        read_csv(spark, str(Path(path).parent), NOTES_SCHEMA),
        [*rows, ('5" disk', 301, "and\nmore")],
    )


def test_lines_parse_identically_with_and_without_multiline_values(spark, tmp_path):
    lines = '﻿note,number,remark\n"",x,\n a ,1\n"a"b,2,c,extra\n\x00,,#\n#no comment,3,\\\n,,\n'
    single_line_rows = read_csv(
        spark, write(tmp_path / "plain.csv", lines), NOTES_SCHEMA
    ).collect()
    multiline_df = read_csv(
        spark, write(tmp_path / "spanning.csv", lines + '"a\nb",9,c\n'), NOTES_SCHEMA
    )
    assert len(single_line_rows) == 6
    assert_rows(multiline_df, [*single_line_rows, ("a\nb", 9, "c")])


def test_header_is_validated_for_files_with_multiline_values(spark, tmp_path):
    write(tmp_path / "large.csv", "note,number,remark\n" + "a,1,b\n" * 50)
    write(tmp_path / "swapped.csv", 'remark,number,note\n"a\nb",2,c\n')
    with pytest.raises(SchemaMismatch, match="swapped.csv"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA)


def test_stream_parses_like_batch_and_resumes_after_malformed_file_is_fixed(
    spark, zones, tmp_path
):
    def run_payments_stream():
        payments_df = run_stream(
            spark, "process_payments", f"{tmp_path}/landing", zones
        )
        return payments_df.select("payment_id", "payment_method")

    mixed_csv = f'{PAYMENT_HEADER}\nY1,O1,,1,card,failed\r\nY2,O1,,1,"gift\r\ncard",settled\r\nY3,O1,,1,card,cancelled\r\n'
    write(tmp_path / "landing/payments/a [1].csv", mixed_csv)
    assert_rows(run_payments_stream(), [("Y2", "gift\r\ncard")])

    malformed_csv = f'{PAYMENT_HEADER}\nY4,O1,,1,"card,settled\nY5,O1,,1,card,settled\n'
    write(tmp_path / "landing/payments/b.csv", malformed_csv)
    with pytest.raises(StreamingQueryException, match="line 2 of .*b.csv"):
        run_payments_stream()
    write(tmp_path / "landing/payments/b.csv", malformed_csv.replace('"', "X"))
    assert_rows(
        run_payments_stream(), [("Y2", "gift\r\ncard"), ("Y4", "Xcard"), ("Y5", "card")]
    )
