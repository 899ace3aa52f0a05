import pytest


@pytest.fixture
def as_if_large(configure, many_partitions, monkeypatch) -> None:
    """Force the large-corpus code paths: disable broadcast joins and make groups span Arrow batches."""
    monkeypatch.setattr("tallyhouse.operators.joins.BROADCAST_ROWS", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
