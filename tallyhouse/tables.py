"""Table definitions for the order system: schemas and row-level validation rules."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.rules import is_accepted_status, is_positive

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType([*schema.fields, *columns(**types).fields])


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return columns(**dict.fromkeys(schema.names, STRING))


@dataclass(frozen=True)
class ValidationRule:
    """A predicate on one column. Rows for which it is false or null are rejected with ``reason``."""

    column: str
    test: Callable[[str], Column]
    reason: str

    def passes(self) -> Column:
        return self.test(self.column)


@dataclass(frozen=True)
class Table:
    """An exported table whose first column is its primary key."""

    name: str
    schema: StructType
    rule: ValidationRule | None = None

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def date_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == DATE]

    @property
    def processed_schema(self) -> StructType:
        """The schema used in the processed zone, where dates are stored as timestamps."""
        return self.schema_with_dates_as(TIMESTAMP)

    def schema_with_dates_as(self, data_type: DataType) -> StructType:
        return columns(
            **{
                f.name: data_type if f.dataType == DATE else f.dataType
                for f in self.schema
            }
        )


CUSTOMERS = Table(
    "customers",
    columns(
        customer_id=STRING,
        full_name=STRING,
        email=STRING,
        signup_date=DATE,
        phone=STRING,
        region=STRING,
    ),
)
EMPLOYEES = Table(
    "employees",
    columns(
        employee_id=STRING,
        full_name=STRING,
        email=STRING,
        role=STRING,
        team=STRING,
        contact_number=STRING,
        start_date=DATE,
    ),
)
ORDERS = Table(
    "orders",
    columns(
        order_id=STRING,
        customer_id=STRING,
        order_date=DATE,
        status=STRING,
        channel=STRING,
        total_amount=DOUBLE,
        currency=STRING,
    ),
    ValidationRule("total_amount", is_positive, "invalid_amount"),
)
ORDER_ITEMS = Table(
    "order_items",
    columns(
        order_item_id=STRING,
        order_id=STRING,
        product_id=STRING,
        product_name=STRING,
        category=STRING,
        quantity=INT,
        price_per_unit=DOUBLE,
        discount=DOUBLE,
    ),
)
PAYMENTS = Table(
    "payments",
    columns(
        payment_id=STRING,
        order_id=STRING,
        payment_date=DATE,
        amount=DOUBLE,
        payment_method=STRING,
        payment_status=STRING,
    ),
    ValidationRule("payment_status", is_accepted_status, "invalid_status"),
)

TABLES = {
    table.name: table for table in (CUSTOMERS, EMPLOYEES, ORDERS, ORDER_ITEMS, PAYMENTS)
}

# Change feeds that emit the full record on every save, and the unparsed lines of landing files.
CUSTOMER_UPDATES_SCHEMA = extend_schema(
    CUSTOMERS.schema, changed_at=TIMESTAMP, received_at=TIMESTAMP
)
ORDER_UPDATES_SCHEMA = extend_schema(
    ORDERS.schema, updated_at=TIMESTAMP, received_at=TIMESTAMP
)
LANDING_LINES_SCHEMA = columns(file_name=STRING, line_no=LONG, line_text=STRING)

# Manual review decisions on whether an order's payments were abusive.
PAYMENT_REVIEWS_SCHEMA = columns(
    review_id=LONG, order_id=STRING, decided_on=DATE, verdict=STRING
)


class SchemaMismatch(ValueError):
    """Raised when a table does not match its declared schema."""


def get_table(name: str) -> Table:
    if name not in TABLES:
        raise ValueError(
            f"Unknown table {name!r}; expected one of {', '.join(TABLES)}."
        )
    return TABLES[name]


def diff_schemas(actual: StructType, expected: StructType) -> list[str]:
    """List the differences in column names, types and order. Nullability is ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    differences = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    differences += [
        f"{name} is unexpected" for name in actual_types if name not in expected_types
    ]
    differences += [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name, dtype) != dtype
    ]
    if actual_types.keys() == expected_types.keys() and actual.names != expected.names:
        differences.append(f"columns come as {', '.join(actual.names)}")
    return differences


def require_schema(df: DataFrame, expected: StructType, name: str) -> DataFrame:
    """Return ``df`` if its schema matches, otherwise raise ``SchemaMismatch`` listing all differences."""
    differences = diff_schemas(df.schema, expected)
    if differences:
        raise SchemaMismatch(
            f"{name} does not match its declared schema: {'; '.join(differences)}."
        )
    return df
