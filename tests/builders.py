"""Test row builders with defaults, so tests specify only the relevant fields. All personal data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallyhouse import tables

_SOURCE_TABLES = {
    **{name: (f"raw_{name}", table.schema) for name, table in tables.TABLES.items()},
    "customer_snapshot": ("customer_snapshot", tables.CUSTOMERS.schema),
    "customer_updates": ("customer_updates", tables.CUSTOMER_UPDATES_SCHEMA),
    "order_updates": ("order_updates", tables.ORDER_UPDATES_SCHEMA),
    "landing_lines": ("landing_lines", tables.LANDING_LINES_SCHEMA),
    "payment_reviews": ("payment_reviews", tables.PAYMENT_REVIEWS_SCHEMA),
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def customer(customer_id: str | None, **values: object) -> dict:
    defaults = {"full_name": "Ann Test", "signup_date": "2025-01-01", "region": "North"}
    return {"customer_id": customer_id, **defaults, **values}


def employee(employee_id: str | None, **values: object) -> dict:
    defaults = {
        "email": f"{employee_id}@example.com",
        "role": "Data Engineer",
        "team": "Tech Team",
    }
    return {"employee_id": employee_id, **defaults, **values}


def order(
    order_id: str | None,
    customer_id: str | None = "C1",
    on: object = "2025-09-01",
    **values: object,
) -> dict:
    defaults = {
        "status": "placed",
        "channel": "web",
        "total_amount": 10.0,
        "currency": "USD",
    }
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": on,
        **defaults,
        **values,
    }


def item(
    item_id: str | None,
    order_id: str | None = "O1",
    product_id: str | None = "P1",
    **values: object,
) -> dict:
    defaults = {
        "product_name": "Kettle",
        "category": "Kitchen",
        "quantity": 1,
        "price_per_unit": 10.0,
        "discount": 0.0,
    }
    return {
        "order_item_id": item_id,
        "order_id": order_id,
        "product_id": product_id,
        **defaults,
        **values,
    }


def payment(
    payment_id: str | None,
    order_id: str | None = "O1",
    on: object = "2025-09-01",
    **values: object,
) -> dict:
    defaults = {"amount": 10.0, "payment_method": "card", "payment_status": "settled"}
    return {
        "payment_id": payment_id,
        "order_id": order_id,
        "payment_date": on,
        **defaults,
        **values,
    }


def file_lines(file_name: str, *lines: str, first_line: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": i, "line_text": line}
        for i, line in enumerate(lines, first_line)
    ]


def _coerce_value(value: object, data_type: DataType) -> object:
    if isinstance(value, str) and data_type == tables.DATE:
        return day(value)
    if isinstance(value, str) and data_type == tables.TIMESTAMP:
        return parse_timestamp(value).replace(tzinfo=UTC)
    return value


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(row.keys() <= set(schema.names) for row in records)
    coerced = [
        {
            field.name: _coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in records
    ]
    return pa.Table.from_pylist(coerced, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Dates and UTC timestamps may be given as ISO strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_exports(folders: pytest.TempPathFactory, **rows: Iterable[Mapping]) -> str:
    assert rows.keys() <= _SOURCE_TABLES.keys()
    folder = folders.mktemp("exports")
    for name, (file_name, schema) in _SOURCE_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, rows.get(name, [])), folder / f"{file_name}.parquet"
        )
    return str(folder)


def files_below(folder: str | Path) -> dict[str, int]:
    """Map each file under ``folder`` to its modification time, to detect which files a job changed."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}
