"""End-to-end tests for the daily CSV pipeline: outputs, failures, notifications and restarts. All rows are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, StreamingQueryException

from tallyhouse import cli
from tallyhouse.concurrency import run_concurrently
from tallyhouse.plans.daily import run
from tallyhouse.plans.daily.curated import curate_table, read_curated
from tallyhouse.plans.daily.notices import read_notices
from tallyhouse.plans.daily.processed import process_table
from tallyhouse.plans.daily.run import (
    TASKS,
    get_finished_tasks,
    run_day,
    build_run_report,
    run_task,
)
from tallyhouse.plans.history.dimension import dimension_table
from tallyhouse.plans.quality.checks import audit_processed_zone
from tallyhouse.sources.zones import Zones, read_processed
from tallyhouse.streaming.watch import STREAM_JOBS, run_stream
from tallyhouse.tables import (
    CUSTOMER_UPDATES_SCHEMA,
    EMPLOYEES,
    ORDER_UPDATES_SCHEMA,
    ORDERS,
    SchemaMismatch,
)
from tests.builders import day, files_below, parse_timestamp
from tests.comparison import assert_rows
from tests.small_shop import RAW_FILES, RUN_DATE

HEADER_CHANGES = {
    "swapped": ("status,channel", "channel,status"),
    "missing": (",currency", ""),
    "extra": (",currency", ",currency,note"),
    "renamed": ("order_id", "id"),
    "other case": ("order_id", "ORDER_ID"),
}

EXPECTED_REPORT = [
    ("processed", "customers", 1, None),
    ("processed", "employees", 2, None),
    ("processed", "orders", 2, 35.5),
    ("processed", "order_items", 3, 2.5),
    ("processed", "payments", 1, 30.0),
    ("curated", "customer_orders_summary", 1, 35.5),
    ("curated", "order_facts", 2, 35.5),
    ("curated", "daily_sales_aggregates", 1, 30.0),
    ("alerts", "payment_alert_messages", 1, 30.0),
]


def read_outcomes(spark, zones, attempt):
    return {
        row.table_name: row.outcome
        for row in read_notices(spark, zones).collect()
        if row.attempt == attempt
    }


def test_daily_run_writes_all_tables_and_is_idempotent(spark, zones):
    for attempt in (1, 2):
        run_day(spark, zones, RUN_DATE)
        assert_rows(
            build_run_report(spark, zones, RUN_DATE),
            [(*row, attempt) for row in EXPECTED_REPORT],
        )
        assert read_outcomes(spark, zones, attempt) == dict.fromkeys(TASKS, "SUCCESS")
    assert_rows(
        read_notices(spark, zones).select("run_date", "recipients").distinct(),
        [(RUN_DATE, "bo@example.com")],
    )
    assert Path(zones.curated, "order_facts/order_date=2025-09-01").is_dir()
    assert Path(zones.curated, "daily_sales_aggregates/order_date=2025-09-01").is_dir()


def test_malformed_values_become_null_before_validation(spark, zones):
    process_table(spark, "orders", zones)
    orders_df = read_processed(spark, zones, ORDERS).select(
        "order_id", "order_date", "total_amount", "currency"
    )
    assert_rows(
        orders_df,
        [("O1", parse_timestamp("2025-09-01"), 30.0, "USD"), ("O2", None, 5.5, None)],
    )


@pytest.mark.parametrize("change", HEADER_CHANGES)
def test_header_mismatch_fails_task(spark, zones, change):
    Path(zones.raw_csv(ORDERS)).write_text(
        RAW_FILES["orders"].replace(*HEADER_CHANGES[change])
    )
    with pytest.raises(SchemaMismatch, match="CSV header"):
        process_table(spark, "orders", zones)
    assert not Path(zones.processed).exists()


@pytest.mark.parametrize("changed_part", [0, 1])
def test_header_mismatch_in_any_file_fails_task(spark, zones, changed_part):
    zones = replace(zones, raw_name="{table}-*.csv")
    for part in range(2):
        header_change = HEADER_CHANGES["swapped"] if part == changed_part else ("", "")
        Path(zones.raw, f"orders-{part}.csv").write_text(
            RAW_FILES["orders"].replace(*header_change)
        )
    with pytest.raises((SchemaMismatch, Py4JJavaError), match="CSV header"):
        process_table(spark, "orders", zones)


def test_unknown_table_or_task_name_raises(spark, zones):
    with pytest.raises(ValueError, match="Unknown table 'refunds'"):
        process_table(spark, "refunds", zones)
    with pytest.raises(ValueError, match="Unknown curated table 'orders'"):
        curate_table(spark, "orders", zones, RUN_DATE)
    with pytest.raises(ValueError, match="Unknown task 'refunds'"):
        run_day(spark, zones, RUN_DATE, stop_after="refunds")


def test_failed_task_records_notification_and_blocks_downstream_stages(spark, zones):
    Path(zones.raw_csv(EMPLOYEES)).unlink()
    with pytest.raises(AnalysisException, match="employees.csv"):
        run_day(spark, zones, RUN_DATE)
    assert read_outcomes(spark, zones, 1) == {
        **dict.fromkeys(RAW_FILES, "SUCCESS"),
        "employees": "FAILURE",
    }
    assert (
        "employees.csv"
        in read_notices(spark, zones).where("outcome = 'FAILURE'").first().body
    )
    assert not Path(zones.curated).exists()


def test_resume_overwrites_partial_output_and_skips_finished_tasks(
    spark, zones, monkeypatch
):
    def fail_after_writing_facts(spark, table_name, zones, run_date):
        curate_table(spark, table_name, zones, run_date)
        if table_name == "order_facts":
            facts_dir = Path(zones.curated, table_name)
            (facts_dir / "order_date=2025-09-01").rename(
                facts_dir / "order_date=1999-01-01"
            )
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(run, "curate_table", fail_after_writing_facts)
        run_day(spark, zones, RUN_DATE)
    finished_paths = [zones.processed, zones.path("curated", "customer_orders_summary")]
    files_before = list(map(files_below, finished_paths))

    run_day(spark, zones, RUN_DATE, resume=True)
    resumed_tasks = ("order_facts", "payment_alert_messages")
    assert_rows(
        build_run_report(spark, zones, RUN_DATE),
        [(*row, 2 if row[1] in resumed_tasks else 1) for row in EXPECTED_REPORT],
    )
    assert list(map(files_below, finished_paths)) == files_before
    assert not Path(zones.curated, "order_facts/order_date=1999-01-01").exists()


def test_finished_tasks_exclude_stale_outputs_and_other_run_dates(spark, zones):
    run_day(spark, zones, RUN_DATE)
    assert get_finished_tasks(spark, zones, day("2025-10-01")) == {}
    run_day(spark, zones, RUN_DATE, stop_after="customers")
    assert get_finished_tasks(spark, zones, RUN_DATE) == {
        **dict.fromkeys(RAW_FILES, 1),
        "customers": 2,
    }


def test_audit_fails_when_processed_date_column_is_not_timestamp(spark, zones):
    run_day(spark, zones, RUN_DATE, stop_after="payments")
    spark.createDataFrame([], ORDERS.schema).write.mode("overwrite").parquet(
        zones.path("processed", "orders")
    )
    with pytest.raises(SchemaMismatch, match="order_date is date, not timestamp"):
        audit_processed_zone(spark, zones)


def test_cli_runs_stops_and_resumes(spark, zones, tmp_path, capsys):
    path_args = ["--root", str(tmp_path), "--curated", str(tmp_path / "elsewhere")]
    cli.main(
        ["run", *path_args, "--run-date", "2025-09-30", "--stop-after", "payments"]
    )
    assert "order_facts" not in capsys.readouterr().out
    cli.main(["run", *path_args, "--run-date", "2025-09-30", "--resume"])
    assert read_outcomes(spark, zones, 2).keys() == TASKS.keys() - RAW_FILES.keys()
    assert (tmp_path / "elsewhere/order_facts").is_dir()
    cli.main(["audit", *path_args])
    assert "invalid_status" in capsys.readouterr().out


def test_cli_runs_individual_tasks(spark, zones, tmp_path):
    commands = (
        "process orders",
        "process payments",
        "process customers",
        "curate customer_orders_summary",
    )
    for command in (*commands, "alerts", "queue-alerts --run-date 2025-09-30"):
        cli.main([*command.split(), "--root", str(tmp_path)])
    for table in (
        "curated/customer_orders_summary",
        "alerts/payment_alert_messages",
        "alerts/payment_alert_outbox",
    ):
        assert spark.read.parquet(str(tmp_path / table)).count() == 1


def test_individual_tasks_record_notifications_and_resume_skips_successful_ones(
    spark, zones, tmp_path
):
    def run_cli(command):
        cli.main(
            [*command.split(), "--root", str(tmp_path), "--run-date", "2025-09-30"]
        )

    run_cli("process orders")
    with pytest.raises(AnalysisException):
        run_cli("curate order_facts")
    notifications_df = read_notices(spark, zones).select(
        "attempt", "stage", "outcome", "row_count", "recipients"
    )
    expected = [
        (1, "Raw to Processed", "SUCCESS", 2),
        (2, "Processed to Curated", "FAILURE", None),
    ]
    assert_rows(notifications_df, [(*row, "bo@example.com") for row in expected])
    run_cli("run --resume")
    assert read_outcomes(spark, zones, 3).keys() == TASKS.keys() - {"orders"}


def test_concurrent_tasks_are_all_recorded(spark, zones):
    run_concurrently(
        spark, lambda name: run_task(spark, name, zones, RUN_DATE), list(RAW_FILES)
    )
    assert get_finished_tasks(spark, zones, RUN_DATE).keys() == RAW_FILES.keys()
    assert_rows(read_notices(spark, zones).select("table_name"), zip(RAW_FILES))


def test_daily_run_supports_hadoop_only_filesystem(spark, zones, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./data", tmp_path.as_uri()
    )
    viewfs_zones = Zones.under("viewfs://shop/data")
    run_day(spark, viewfs_zones, RUN_DATE)
    assert_rows(
        build_run_report(spark, viewfs_zones, RUN_DATE),
        [(*row, 1) for row in EXPECTED_REPORT],
    )


def test_cli_validates_landing_zone(spark, tmp_path, capsys):
    batch_dir = tmp_path / "landing/orders/2025-10-01"
    batch_dir.mkdir(parents=True)
    (batch_dir / "full.csv").write_text(RAW_FILES["orders"])
    (batch_dir / "short.csv").write_text("order_id\nO9\n")
    cli.main(
        [
            "check-landing",
            "--landing",
            str(tmp_path / "landing"),
            "--output",
            str(tmp_path / "checked"),
        ]
    )
    stdout = capsys.readouterr().out
    assert "short.csv" in stdout and "full.csv" not in stdout
    quarantined_df = spark.read.parquet(str(tmp_path / "checked/quarantine")).select(
        "line_no", "reason"
    )
    assert_rows(
        quarantined_df, [(3, "bad_date"), (4, "bad_number"), (2, "field_count")]
    )
    valid_rows = [
        ("O1", "C1", parse_timestamp("2025-09-01"), "placed", "web", 30.0, "USD")
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "checked/orders")), valid_rows)


def test_cli_previews_or_writes_query_results(spark, sample_exports, tmp_path, capsys):
    cli.main(["query", "delayed_payments", "--exports", sample_exports])
    assert "days_to_pay: integer" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "delayed_payments",
            "--exports",
            sample_exports,
            "--output",
            str(tmp_path),
        ]
    )
    assert not spark.read.parquet(str(tmp_path)).isEmpty()


def test_reports_run_on_raw_files_or_processed_tables(spark, zones, tmp_path):
    def count_first_time_buyers(run_date, *source_args):
        options = [
            "--root",
            str(tmp_path),
            "--date",
            f"run_date={run_date}",
            "--output",
            str(tmp_path / "report"),
        ]
        cli.main(["query", "first_time_buyers", *source_args, *options])
        return spark.read.parquet(str(tmp_path / "report")).count()

    assert count_first_time_buyers("2025-09-08", "--from-raw") == 1
    process_table(spark, "orders", zones)
    Path(zones.raw_csv(ORDERS)).unlink()
    assert (
        count_first_time_buyers("2025-09-08"),
        count_first_time_buyers("2025-09-09"),
    ) == (1, 0)


def test_cli_maintains_customer_scd2_history(spark, zones, tmp_path):
    cli.main(["merge-customers", "--root", str(tmp_path), "--run-date", "2025-09-30"])
    Path(zones.raw, "customers_next.csv").write_text(
        RAW_FILES["customers"].replace("North", "South")
    )
    cli.main(
        [
            "merge-customers",
            "--root",
            str(tmp_path),
            "--run-date",
            "2025-10-01",
            "--raw-name",
            "{table}_next.csv",
        ]
    )
    versions_df = dimension_table(
        spark, zones.path("curated", "customer_dimension")
    ).read()
    assert_rows(
        versions_df.select("region", "effective_to"),
        [("North", parse_timestamp("2025-10-01")), ("South", None)],
    )


def test_cli_applies_consecutive_update_batches(spark, zones, tmp_path):
    run_day(spark, zones, RUN_DATE, stop_after="order_facts")
    updates_path = tmp_path / "updates.csv"
    for update in ("O1,C1,2025-09-05,placed,app,30.0,USD", "O2,C1,,placed,web,0,USD"):
        updates_path.write_text(
            f"{','.join(ORDER_UPDATES_SCHEMA.names)}\n{update},2025-10-01 08:00:00,2025-10-01 09:00:00\n"
        )
        cli.main(
            ["apply-updates", "--root", str(tmp_path), "--updates", str(updates_path)]
        )
    facts_df = read_curated(spark, zones, "order_facts").select(
        "order_id", "order_date", "channel"
    )
    assert_rows(facts_df, [("O1", day("2025-09-05"), "app")])


# For each streaming job, the columns to check and their expected distinct values after ingesting the files below.
EXPECTED_STREAM_OUTPUTS = {
    "csv_item_ingest": ("order_item_id quantity", [("I1", 2), ("I2", 1), ("I3", 1)]),
    "process_payments": (
        "payment_id payment_date",
        [("Y2", parse_timestamp("2025-09-04"))],
    ),
    "order_latest_state": (
        "status updated_at",
        [("shipped", parse_timestamp("2025-10-01 08:00"))],
    ),
    "order_facts": ("order_item_id net_revenue", [("I1", 30.0), ("I2", 5.5)]),
    "daily_order_totals": (
        "order_date region total_sales",
        [(day("2025-09-01"), "North", 30.0)],
    ),
    "delayed_payments": ("payment_id days_to_pay", [("Y2", 3)]),
    "unpaid_order_alerts": ("order_id due_date", [("O1", day("2025-09-03"))]),
    "payment_failure_rates": ("attempts failures", [(1, 1), (2, 1), (1, 0)]),
    "customer_active_spells": (
        "customer_id spell_start order_days",
        [("C1", day("2025-09-01"), 1)],
    ),
    "customer_scd2": (
        "region effective_from",
        [("North", parse_timestamp("2025-10-01 08:00"))],
    ),
}


@pytest.fixture
def landing(tmp_path):
    timestamps = "2025-10-01 08:00:00,2025-10-01 09:00:00"
    feeds = {
        **RAW_FILES,
        "order_updates": f"{','.join(ORDER_UPDATES_SCHEMA.names)}\nO1,C1,2025-09-01,shipped,web,30.0,USD,{timestamps}\n",
        "customer_updates": f"{','.join(CUSTOMER_UPDATES_SCHEMA.names)}\nC1,Ann Test,,2025-09-01,,North,{timestamps}\n",
    }
    for name, text in feeds.items():
        (tmp_path / f"landing/{name}/2025-10-01").mkdir(parents=True)
        (tmp_path / f"landing/{name}/2025-10-01/export.csv").write_text(text)
    return str(tmp_path / "landing")


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streaming_job_processes_landing_files(spark, zones, landing, job):
    for table in STREAM_JOBS[job].lookups:
        process_table(spark, table.name, zones)
    columns, expected = EXPECTED_STREAM_OUTPUTS[job]
    assert_rows(
        run_stream(spark, job, landing, zones).select(columns.split()).distinct(),
        expected,
    )


def test_header_mismatch_stops_all_streaming_queries(spark, zones, landing):
    Path(landing, "payments/wrong.csv").write_text(RAW_FILES["orders"] * 9)
    with pytest.raises(StreamingQueryException, match="CSV header"):
        run_stream(spark, "process_payments", landing, zones, every="100 milliseconds")
    assert not spark.streams.active


def test_cli_resumes_stream_without_reprocessing_files(
    spark, landing, tmp_path, capsys
):
    for _ in range(2):
        cli.main(
            ["stream", "csv_item_ingest", "--root", str(tmp_path), "--landing", landing]
        )
        assert capsys.readouterr().out.count("Kettle") == 3
