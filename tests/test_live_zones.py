"""Test reports on the stored zones and the incremental jobs that update them between full runs, on synthetic data."""

import shutil
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.catalog import QUERIES, shift_default_dates
from tallyhouse.crosscheck import load_crosscheck_statements, prepend_cleaning_ctes
from tallyhouse.plans.corrections import merge
from tallyhouse.plans.corrections.erasure import erase_customers
from tallyhouse.plans.daily.run import TASKS, get_finished_tasks, read_stored, run_day
from tallyhouse.plans.deliveries.intake import (
    build_ingestion_report,
    rejected_lines_log,
    ingest_deliveries,
)
from tallyhouse.plans.history.dimension import store_history
from tallyhouse.plans.sales.regions import region_report
from tallyhouse.sources import rewrite
from tallyhouse.sources.landing import DELIVERED_TABLES
from tallyhouse.sources.zones import Zones
from tallyhouse.tables import (
    CUSTOMER_UPDATES_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    ORDERS,
    TABLES,
)
from tests.builders import (
    customer,
    day,
    file_lines,
    files_below,
    frame,
    item,
    order,
    payment,
)
from tests.comparison import assert_rows, connect, collect_rows
from tests.small_shop import RAW_FILES, RUN_DATE

HEADERS = {name: ",".join(table.schema.names) for name, table in TABLES.items()}
MORE_ROWS = {
    "customers": "C2,Di Test,di@example.com,2025-01-01,0002,South\n",
    "orders": "O4,C2,2025-08-15,placed,web,7.0,USD\nO5,C2,2025-08-16,placed,web,9.0,USD\n",
    "order_items": "I4,O4,P2,Kite,Toys,1,7.0,0.0\nI5,O5,P2,Kite,Toys,1,9.0,0.0\n",
    "payments": "Y4,O4,2025-08-25,7.0,card,settled\nY5,O5,2025-08-16,9.0,card,settled\n",
}
NEXT_RUN_DATE = day("2025-10-03")


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shop")
    (root / "raw").mkdir()
    for name, text in RAW_FILES.items():
        (root / f"raw/{name}_csv.csv").write_text(text + MORE_ROWS.get(name, ""))
    run_day(spark, make_zones(root), RUN_DATE)
    return root


@pytest.fixture
def zones(finished_run, tmp_path):
    return make_zones(shutil.copytree(finished_run, tmp_path / "shop"))


def make_zones(root):
    return replace(Zones.under(str(root)), raw_name="{table}_csv.csv")


def command(zones, *args):
    cli.main(
        [
            *args,
            *(
                f"--{name.replace('_', '-')}={value}"
                for name, value in vars(zones).items()
            ),
        ]
    )


def assert_same_tables(spark, zones, expected_zones):
    for name in TASKS:
        assert_rows(
            read_stored(spark, zones, name),
            collect_rows(read_stored(spark, expected_zones, name)),
        )


def stop_while_overwriting(rows, path):
    """Simulate a cluster failure mid-overwrite: the old files are deleted but the new ones are not yet written."""
    rows.limit(0).write.mode("overwrite").parquet(path)
    Path(path, "_SUCCESS").unlink()
    raise ConnectionError


def test_reports_read_stored_tables_instead_of_newer_raw_export(spark, zones):
    Path(zones.raw_csv(ORDERS)).write_text(RAW_FILES["orders"].replace("30.0", "31.0"))
    expected = [
        ("North", 35.5, 30.0, "C1", 1, 1, 1),
        ("South", 16.0, 16.0, "C2", 1, 0, 1),
    ]
    assert_rows(region_report(spark, zones, day("2025-09-08")), expected)
    assert_rows(region_report(spark, zones).select("first_time_buyers"), [(0,), (0,)])
    bridge_df = QUERIES["sales_control_bridge"](spark, zones).select(
        "order_month", "curated_sales", "unexplained"
    )
    assert_rows(
        bridge_df,
        [
            (None, 0.0, 0.0),
            (day("2025-08-01"), 16.0, 16.0),
            (day("2025-09-01"), 30.0, -1.0),
        ],
    )


def test_fact_reports_read_only_stored_facts_and_month_report_prunes_partitions(
    spark, zones
):
    shutil.rmtree(zones.processed)
    assert_rows(
        QUERIES["top_customers_by_region"](spark, zones).select("total_revenue"),
        [(35.5,), (16.0,)],
    )
    for path in Path(zones.curated).glob("order_facts/order_date=2025-08-*/*.parquet"):
        path.write_text(
            "made-up text in place of Parquet, so that opening this file fails"
        )
    assert_rows(
        QUERIES["month_category_report"](spark, zones),
        [("North", "Kitchen", 1, 1, 2, 2.0, 30.0)],
    )


def test_cli_reports_on_live_zones_default_to_current_date(spark, zones, tmp_path):
    today = datetime.now(UTC).date()
    Path(zones.raw_csv(ORDERS)).write_text(
        f"{HEADERS['orders']}\nO1,old,2025-09-29,,,1,\nO2,new,{today},,,1,\n"
    )
    command(
        zones,
        "query",
        "first_time_buyers",
        "--from-raw",
        "--output",
        f"{tmp_path}/report",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report").select("customer_id"), [("new",)]
    )
    expected_dates = {"first_day": day("2025-01-01"), "last_day": day("2025-12-31")}
    assert (
        shift_default_dates(QUERIES["rolling_sales_trend"], day("2025-12-31"))
        == expected_dates
    )


def test_corrected_zones_match_full_rebuild_after_crash_and_stale_update(
    spark, zones, tmp_path, monkeypatch
):
    def apply_updates(*rows, changed_at="2025-10-02 08:00:00"):
        lines = [
            ",".join(ORDER_UPDATES_SCHEMA.names),
            *(f"{row},{changed_at},2025-10-03 09:00:00" for row in rows),
        ]
        (tmp_path / "updates.csv").write_text("\n".join(lines))
        command(
            zones,
            "apply-updates",
            "--updates",
            f"{tmp_path}/updates.csv",
            "--run-date",
            str(NEXT_RUN_DATE),
        )

    voided_order = "O1,C1,2025-09-01,placed,web,0,USD"
    moved_order = "O4,C1,2025-08-24,placed,app,7.0,USD"
    unaffected = [
        Path(zones.curated, name, "order_date=2025-08-16")
        for name in ("order_facts", "daily_sales_aggregates")
    ]
    files_before = list(map(files_below, unaffected))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(rewrite, "overwrite_table", stop_while_overwriting)
        apply_updates(voided_order, moved_order)
    apply_updates(voided_order, moved_order)
    apply_updates(
        "O1,C1,2025-09-01,placed,web,30.0,USD",
        moved_order,
        changed_at="2025-10-01 08:00:00",
    )
    assert (
        list(map(files_below, unaffected)) == files_before
        and get_finished_tasks(spark, zones, RUN_DATE).keys() == TASKS.keys()
    )

    unchanged = [
        line
        for line in Path(zones.raw_csv(ORDERS)).read_text().splitlines()
        if line[:2] not in ("O1", "O4")
    ]
    Path(zones.raw_csv(ORDERS)).write_text("\n".join([*unchanged, moved_order]))
    rebuilt_zones = replace(make_zones(tmp_path / "rebuilt"), raw=zones.raw)
    run_day(spark, rebuilt_zones, NEXT_RUN_DATE)
    assert_same_tables(spark, zones, rebuilt_zones)
    assert QUERIES["month_category_report"](spark, zones).isEmpty()


def test_ingestion_is_exactly_once_after_crash_and_late_file_does_not_overwrite(
    spark, zones, tmp_path, monkeypatch
):
    def land_file(name, *lines, header=None):
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(
            "\r\n".join([header or HEADERS[name.split("/")[0]], *lines]).encode()
        )

    land_file(
        "orders/2025-10-02/a [1].csv",
        "O4,C2,2025-08-15,placed,web,8.0,USD",
        "",
        "O6,C2,2025-02-30,placed,web,1,USD",
    )
    land_file("order_items/2025-10-01/a.csv", "I5,O1,P2,Kite,Toys,1,9.0,0.0")
    land_file("customers/2025-10-01/a.csv", "C2,Di Test,,,,West")
    land_file(
        "payments/2025-10-01/a.csv",
        "Y4,O4,2025-08-25,7.0,card,failed",
        header="id,a,b,c,d,e",
    )
    land_file("payments/2025-10-09/not-yet.csv", "Y4,O4,2025-08-25,7.0,card,failed")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merge, "replace_dates", lambda *_: 1 / 0)
        ingest_deliveries(spark, f"{tmp_path}/landing", zones, NEXT_RUN_DATE)
    ingest_deliveries(spark, f"{tmp_path}/landing", zones, NEXT_RUN_DATE)
    land_file("orders/2025-10-01/late.csv", "O4,C2,2025-08-15,placed,web,1.0,USD")
    command(
        zones,
        "take-deliveries",
        "--landing",
        f"{tmp_path}/landing",
        "--run-date",
        str(NEXT_RUN_DATE),
    )

    facts_df = read_stored(spark, zones, "order_facts").select(
        "order_item_id", "order_id", "region"
    )
    assert_rows(
        facts_df,
        [
            ("I1", "O1", "North"),
            ("I2", "O2", "North"),
            ("I4", "O4", "West"),
            ("I5", "O1", "North"),
        ],
    )
    assert_rows(
        rejected_lines_log(spark, zones).read().select("line_no", "reason"),
        [(4, "bad_date"), (2, "bad_header")],
    )
    report_df = (
        build_ingestion_report(spark, zones, NEXT_RUN_DATE)
        .where("table_name IN ('orders', 'payments')")
        .drop("run_date")
    )
    assert_rows(report_df, [("orders", 2, 1, 4, 52.5), ("payments", 0, 1, 3, 46.0)])


def test_delivered_order_item_reaches_facts_once_its_order_arrives(spark, exports):
    lines = [
        *file_lines(
            "order_items/2025-10-01/a.csv",
            HEADERS["order_items"],
            "I2,O2,P1,Kite,Toys,2,4.0,0",
            "I3,O2",
        ),
        *file_lines(
            "payments/2025-10-02/a.csv",
            HEADERS["payments"],
            *["Y1,O1,2025-09-09,10,card,failed"] * 2,
        ),
        *file_lines(
            "orders/2025-10-05/a.csv",
            HEADERS["orders"],
            "O2,C1,2025-10-05,placed,web,8,USD",
        ),
        *file_lines(
            "orders/2025-10-06/no-header.csv",
            "O3,C1,2025-10-05,placed,web,8,USD",
            first_line=2,
        ),
        *file_lines(
            "orders/2025-02-30/no-day.csv",
            HEADERS["orders"],
            "O4,C1,2025-10-05,placed,web,8,USD",
        ),
    ]
    tables = {
        "customers": [customer("C1")],
        "orders": [order("O1")],
        "order_items": [item("I1")],
    }
    result_df = QUERIES["landing_deliveries_run"](
        spark, exports(**tables, payments=[payment("Y1")], landing_lines=lines)
    )
    expected = {
        "customers": [(0, 0, 1, None)] * 2,
        "employees": [(0, 0, 0, None)] * 2,
        "orders": [(0, 0, 1, 10.0), (1, 1, 2, 18.0)],
        "order_items": [(1, 1, 2, 0.0), (0, 0, 2, 0.0)],
        "payments": [(2, 0, 0, None), (0, 0, 0, None)],
        "customer_orders_summary": [(0, 0, 1, 10.0), (0, 0, 1, 18.0)],
        "order_facts": [(0, 0, 1, 10.0), (0, 0, 2, 18.0)],
        "daily_sales_aggregates": [(0, 0, 0, None)] * 2,
        "payment_alert_messages": [(0, 0, 0, None)] * 2,
    }
    run_dates = NEXT_RUN_DATE, day("2025-10-07")
    assert_rows(
        result_df,
        [
            (date, name, *row)
            for name, rows in expected.items()
            for date, row in zip(run_dates, rows)
        ],
    )


def test_sample_deliveries_match_daily_run_on_merged_exports(spark, sample_exports):
    conn = connect(sample_exports)
    statements = load_crosscheck_statements()
    accepted_sql = f"""
        SELECT split_part(file_name, '/', 1) AS folder, split_part(file_name, '/', 2) AS day, fields FROM data_lines
        ANTI JOIN ({statements["csv_bad_line_quarantine"]}) USING (file_name, line_no)
        SEMI JOIN (FROM ({statements["csv_schema_validation"]}) WHERE verdict = 'ok') USING (file_name)"""
    conn.execute(f"CREATE TABLE accepted AS {prepend_cleaning_ctes(accepted_sql)}")
    for table in DELIVERED_TABLES:
        cast_exprs = (
            f"fields[{i}]::{f.dataType.simpleString()} AS {f.name}"
            for i, f in enumerate(table.schema, 1)
        )
        conn.execute(f"""
            CREATE TABLE merged_{table.name} AS WITH latest AS (
                SELECT {", ".join(cast_exprs)} FROM accepted WHERE folder = '{table.name}'
                QUALIFY day = max(day) OVER (PARTITION BY fields[1])
            ) FROM latest UNION ALL FROM raw_{table.name} ANTI JOIN latest USING ({table.key});
            CREATE OR REPLACE VIEW raw_{table.name} AS FROM merged_{table.name}""")
    result_df = QUERIES["landing_deliveries_run"](spark, sample_exports)
    assert_rows(
        result_df.groupBy().sum("accepted_lines"),
        conn.sql("SELECT count(*) FROM accepted").fetchall(),
    )
    last_run_df = result_df.where("run_date = '2025-10-07'").select(
        "table_name", "row_count", "amount_total"
    )
    assert_rows(
        last_run_df, [row[1:] for row in conn.sql(statements["daily_run"]).fetchall()]
    )


def test_every_table_is_reported_without_deliveries(spark, empty_exports):
    result_df = QUERIES["landing_deliveries_run"](spark, empty_exports).drop("run_date")
    assert_rows(result_df, [(name, 0, 0, 0, None) for name in TASKS] * 2)


def test_interrupted_erasure_resumes_and_removes_pii_from_all_files(
    spark, zones, tmp_path, monkeypatch
):
    updates = [
        customer("C1", changed_at="2025-01-01"),
        customer("C2", full_name="Di Test", changed_at="2025-01-01"),
    ]
    store_history(frame(spark, CUSTOMER_UPDATES_SCHEMA, updates), zones)
    accounts_df = frame(spark, "customer_id string", zip(["C2", "C2", None, "unknown"]))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(rewrite, "overwrite_table", stop_while_overwriting)
        erase_customers(spark, zones, accounts_df)
    (tmp_path / "closed.csv").write_text("customer_id\nC2\n")
    command(zones, "erase", "--accounts", f"{tmp_path}/closed.csv")

    files_before = files_below(tmp_path)
    expected = [
        *[("customers", "C2", 1, 1, 0, 0), ("customers", None, 1, 1, 3, 3)],
        *[
            ("customer_scd2_history", "C2", 1, 1, 0, 0),
            ("customer_scd2_history", None, 1, 1, 1, 1),
        ],
        *[("order_facts", "C2", 2, 2, 0, 0), ("order_facts", None, 2, 2, 2, 2)],
        ("payment_alert_messages", None, 1, 1, 3, 3),
    ]
    assert_rows(erase_customers(spark, zones, accounts_df), expected)
    assert files_below(tmp_path) == files_before
    assert not [
        path for path in tmp_path.rglob("*.parquet") if b"Di Test" in path.read_bytes()
    ]
