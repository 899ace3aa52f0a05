import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import local_session
from tallyhouse.sources.zones import Zones
from tests.awkward import generate_edge_case_tables
from tests.builders import write_exports
from tests.small_shop import RAW_FILES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a large UTC offset, so results that depend on the session time zone fail."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    settings = {
        "spark.sql.session.timeZone": "America/Lima",
        "spark.sql.warehouse.dir": warehouse_dir,
        # Test queries finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = local_session(4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Spread even small datasets across many shuffle partitions, as on a cluster."""
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def traffic(
    spark: SparkSession, configure: Callable[[dict[str, str]], None]
) -> Callable[..., Counter]:
    """Measure a job's ``shuffled`` and ``written`` row counts and shuffle ``bytes``, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sc = spark.sparkContext

    def measure(job: Callable[[], object]) -> Counter:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        try:
            job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker, totals = sc.statusTracker(), Counter()
        for stage_id in {
            s
            for job_id in tracker.getJobIdsForGroup(group_id)
            for s in tracker.getJobInfo(job_id).stageIds
        }:
            if tracker.getStageInfo(stage_id):
                metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
                totals.update(
                    shuffled=metrics.shuffleWriteRecords(),
                    written=metrics.outputRecords(),
                )
                totals.update(bytes=metrics.shuffleWriteBytes())
        assert totals.total()
        return totals

    return measure


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_exports(data_dir: str) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def awkward_exports(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory, **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory)


@pytest.fixture
def exports(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows to a new exports directory. Omitted tables are empty."""
    return partial(write_exports, tmp_path_factory)


@pytest.fixture
def zones(tmp_path: Path) -> Zones:
    """Create zones seeded with the raw files of the small shop dataset."""
    (tmp_path / "raw").mkdir()
    for name, text in RAW_FILES.items():
        (tmp_path / "raw" / f"{name}.csv").write_text(text)
    return Zones.under(str(tmp_path))
