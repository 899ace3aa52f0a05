"""Test the ordered operators against plain Python, with and without splitting skewed groups across partitions."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tests.builders import frame
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key string, time int, value int"


@pytest.fixture(
    autouse=True, params=[0, ordered.HOT_ROWS], ids=["hot groups", "no hot group"]
)
def either_way(request, monkeypatch):
    monkeypatch.setattr(ordered, "HOT_ROWS", request.param)


@pytest.fixture(params=[0.03, 0.5], ids=["long runs", "short runs"])
def groups(request):
    rng = random.Random(5)
    rows_by_key = {}
    for key, size in {"hot": 300, None: 40, "pair": 2, "single": 1}.items():
        value, rows_by_key[key] = None, []
        for time in range(size):
            if rng.random() < request.param:
                value = rng.choice([None, 1, 2, -3])
            rows_by_key[key].append((key, time, value))
    return list(rows_by_key.values())


@pytest.fixture
def rows(spark, groups):
    return frame(spark, SCHEMA, [row for group in groups for row in reversed(group)])


def test_with_previous_row(rows, groups):
    result_df = ordered.with_previous_row(
        rows, ["key"], ["time"], ["time", "value"]
    ).select("key", "time", "previous.*")
    null_row = (None, None, None)
    assert_rows(
        result_df,
        [
            (*row[:2], *prev[1:])
            for group in groups
            for prev, row in zip([null_row, *group], group)
        ],
    )


def test_find_change_points(rows, groups):
    expected = []
    for group in groups:
        starts = [next(run) for _, run in groupby(group, key=lambda row: row[2])]
        expected += [
            (*start, *next_start[1:])
            for start, next_start in zip(starts, [*starts[1:], (None, None, None)])
        ]
    assert_rows(
        ordered.find_change_points(rows, ["key"], "time", ["value"]).select(
            *rows.columns, "next_run.*"
        ),
        expected,
    )


def test_running_sums_in_descending_order(rows, groups):
    def sum_values(records):
        return sum(value or 0 for _, _, value in records)

    result_df = ordered.with_running_sums(
        rows, ["key"], [F.desc("time")], ["value"]
    ).fillna({"value_total": 0})
    expected = [
        (*row, sum_values(group[i + 1 :]), sum_values(group))
        for group in groups
        for i, row in enumerate(group)
    ]
    assert_rows(result_df, expected)


def test_running_max(rows, groups):
    expected = [
        (
            *row,
            max(
                (value for _, _, value in group[:i] if value is not None), default=None
            ),
        )
        for group in groups
        for i, row in enumerate(group)
    ]
    assert_rows(ordered.with_running_max(rows, ["key"], ["time"], "value"), expected)


def test_with_row_number(rows, groups):
    expected = [
        (*row, row_number, len(group))
        for group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert_rows(ordered.with_row_number(rows, ["key"], ["time"]), expected)


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    samples = {
        str(size): sorted(rng.randrange(50) for _ in range(size))
        for size in (1, 2, 3, 4, 20, 21, 500)
    }
    df = frame(
        spark,
        "key string, value int",
        [(key, value) for key in samples for value in samples[key]],
    )
    percentiles = (25, 50, 75, 95, 100)
    grouped = ordered.cumulative_distribution(df, ["key"], "value").groupBy("key")
    expected = [
        (key, *(vals[math.ceil(len(vals) * p / 100) - 1] for p in percentiles))
        for key, vals in samples.items()
    ]
    assert_rows(
        grouped.agg(*(ordered.exact_percentile("value", p) for p in percentiles)),
        expected,
    )


def test_rank_counts_include_only_strictly_lower_rows(spark):
    values = [i % 7 if i % 3 else 0 for i in range(200)]
    df = frame(spark, "id int, value int", enumerate(values))
    result_df = ordered.with_rank_counts(
        df, "id", {"lower": F.col("value"), "higher": -F.col("value")}
    )
    expected = [
        (i, v, sum(w < v for w in values), sum(w > v for w in values), 200)
        for i, v in enumerate(values)
    ]
    assert_rows(result_df, expected)
