"""Small synthetic exports that cover edge cases, including deliberately malformed CSV lines.

Values are sampled from short lists, so ties, duplicate ids, orphaned foreign keys and boundary values are common.
Any value may be null, and keys are skewed: one customer, one order and one product each have about a third of the rows.
"""

import csv
import io
import random
from collections.abc import Callable, Sequence

from tallyhouse import tables
from tests.builders import file_lines

# Boundary dates for the payment term, the trailing week, the 90-day status, month ends and the reporting year.
DATES = (
    *(
        "1970-01-01",
        "2024-07-02",
        "2024-09-25",
        "2024-10-01",
        "2024-12-30",
        "2025-04-01",
        "2025-07-01",
    ),
    *(
        "2025-07-02",
        "2025-07-09",
        "2025-08-31",
        "2025-09-20",
        "2025-09-22",
        "2025-09-23",
        "2025-09-24",
    ),
    *("2025-09-27", "2025-09-28", "2025-09-30", "2025-10-01", "2099-12-31"),
)
TIMESTAMPS = (
    *(
        "1969-12-31 23:59:59.5",
        "2025-08-31 23:59:59",
        "2025-09-01 00:00:00",
        "2025-09-23 23:59:59",
    ),
    *(
        "2025-10-03 00:00:00",
        "2025-10-03 23:59:59.9",
        "2025-10-04 00:00:00",
        "2025-10-04 00:00:01",
    ),
)
NAMES = (
    *(
        "Ann Test",
        " ann test",
        "Anne Test",
        "Ann Tost",
        "Änn Test",
        "änn test",
        "An😀 Test",
        "A",
        "B",
        "",
        " ",
    ),
    *(
        'Bo "B" Test, Jr.',
        "Back\\slash\\",
        "Two\nLines",
        "Cr\r\nLf",
        "#hash",
        "x" * 300,
        "x" * 150 + "y" + "x" * 150,
    ),
)
EMAILS = (
    *(f"person{number}@example.com" for number in range(40)),
    " PERSON1@example.com ",
    "none",
    "",
)
PHONES = (*(f"000{number:04}" for number in range(40)), "(000) 0001", "n/a")
REGIONS = ("North", "North", "north", "South ", "Forêt", "")
CHANNELS = ("web", "web", "store", "WEB")
AMOUNTS = (
    10.0,
    10.0,
    10.0,
    20.0,
    20.0,
    30.0,
    0.1,
    0.2,
    0.3,
    19.99,
    12345678.9,
    0.0,
    -10.0,
)
DATE_STRINGS = (
    "2025-10-01",
    "2024-02-29",
    "2025-02-29",
    "2025-1-5",
    " 2025-10-01",
    "2025-10-01T10:00",
    "01/10/2025",
)
NUMBER_STRINGS = (
    "7",
    "7",
    "-3",
    "007",
    "12.50",
    "1e3",
    "NaN",
    "+4",
    ".5",
    "5.",
    "1,5",
    " 2",
    "2147483648",
    "٣",
)

ValueGenerator = Callable[[], object]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def one_of(values: Sequence) -> ValueGenerator:
        return lambda: rng.choice(values)

    def ids(prefix: str, count: int, hot_key_ratio: float = 0.0) -> ValueGenerator:
        return (
            lambda: f"{prefix}{0 if rng.random() < hot_key_ratio else rng.randrange(count)}"
        )

    def make_rows(
        count: int, names: Sequence[str], generators: Sequence[ValueGenerator]
    ) -> list[dict]:
        rows = [
            {
                name: None if rng.random() < 0.06 else gen()
                for name, gen in zip(names, generators, strict=True)
            }
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    dates = one_of(DATES)
    timestamps = one_of(TIMESTAMPS)
    amounts = one_of(AMOUNTS)
    customer_fields = [
        one_of(NAMES),
        one_of(EMAILS),
        dates,
        one_of(PHONES),
        one_of(REGIONS),
    ]
    statuses = one_of(("delivered", "returned", "cancelled"))
    currencies = one_of(("USD", "EUR", '"', ""))
    order_fields = [
        ids("C", 65, 0.33),
        dates,
        statuses,
        one_of(CHANNELS),
        amounts,
        currencies,
    ]
    employee_fields = [
        one_of(("Data Engineer", "data engineer")),
        one_of(("Tech Team", "Tech Team ")),
        one_of(PHONES),
        dates,
    ]
    item_fields = [
        ids("P", 14, 0.33),
        one_of(NAMES),
        one_of(("Toys", "Bath, Body")),
        one_of((1, 1, 2, 3, 0, -1, 999)),
    ]
    payment_fields = [
        one_of(("card", "card", "cash")),
        one_of(("settled", "settled", "FAILED", "failed", "cancelled")),
    ]
    region_change_fields = [
        *map(one_of, (NAMES[:1], EMAILS[:1], DATES[:1], PHONES[:1], REGIONS))
    ]
    customer_cols = tables.CUSTOMERS.schema.names
    hot_order = dict(
        zip(
            tables.ORDERS.schema.names,
            ("O0", "C0", DATES[0], "cancelled", "WEB", 30.0, "USD"),
        )
    )
    return {
        "customers": make_rows(
            110, customer_cols, [ids("C", 60, 0.1), *customer_fields]
        ),
        "customer_snapshot": make_rows(
            60, customer_cols, [ids("C", 70), *customer_fields]
        ),
        "customer_updates": make_rows(
            200,
            tables.CUSTOMER_UPDATES_SCHEMA.names,
            [ids("C", 30, 0.33), *region_change_fields, timestamps, timestamps],
        ),
        "employees": make_rows(
            30,
            tables.EMPLOYEES.schema.names,
            [ids("E", 25), one_of(NAMES), one_of(EMAILS), *employee_fields],
        ),
        "orders": [
            hot_order,
            *make_rows(350, tables.ORDERS.schema.names, [ids("O", 300), *order_fields]),
        ],
        "order_updates": make_rows(
            150,
            tables.ORDER_UPDATES_SCHEMA.names,
            [ids("O", 320, 0.33), *order_fields, timestamps, timestamps],
        ),
        "order_items": make_rows(
            1200,
            tables.ORDER_ITEMS.schema.names,
            [
                ids("I", 5000),
                ids("O", 310, 0.33),
                *item_fields,
                amounts,
                one_of((0.0, 0.0, 0.5, -1.0, 50.0)),
            ],
        ),
        "payments": make_rows(
            600,
            tables.PAYMENTS.schema.names,
            [ids("Y", 900), ids("O", 310, 0.33), dates, amounts, *payment_fields],
        ),
        "landing_lines": _generate_landing_lines(rng),
    }


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    single_line_strings = [text for text in NAMES if "\n" not in text] + ["Lone\rCr"]
    values_by_type = {
        tables.DATE: DATE_STRINGS,
        tables.DOUBLE: NUMBER_STRINGS,
        tables.INT: NUMBER_STRINGS,
    }

    def to_csv_line(fields: Sequence[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    def make_record(table: tables.Table) -> str:
        fields = [
            rng.choice((*values_by_type.get(field.dataType, single_line_strings), ""))
            for field in table.schema
        ]
        return to_csv_line(rng.choice([fields] * 8 + [fields[:2], [*fields, "extra"]]))

    lines = file_lines("notes/readme.csv", "a,b", "1,2") + file_lines(
        "orders", "order_id"
    )
    for table in (tables.CUSTOMERS, tables.ORDERS, tables.ORDER_ITEMS, tables.PAYMENTS):
        names = table.schema.names
        headers = (
            names,
            names[::-1],
            names[:-1],
            [*names, "note", "note"],
            [*names, names[0]],
            ["", *names],
        )
        for index, header in enumerate(headers):
            body = [
                *(make_record(table) for _ in range(15)),
                "",
                "   ",
                "\t",
                to_csv_line(header),
                "," * (len(names) - 1),
            ]
            lines += file_lines(
                f"{table.name}/2025-10-01/a+b {index}%.csv", to_csv_line(header), *body
            )
        lines += file_lines(
            f"{table.name}/2025-10-02/only-header.csv", to_csv_line(names)
        )
        lines += file_lines(
            f"{table.name}/2025-10-02/blank-header.csv", "", make_record(table)
        )
        lines += file_lines(
            f"{table.name}/2025-10-02/no-header.csv",
            make_record(table),
            make_record(table),
            first_line=2,
        )
    return lines
