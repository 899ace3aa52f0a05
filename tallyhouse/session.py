"""SparkSession builders with settings tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance, not results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE detects skew by size in bytes, and hot-key rows compress so well that the defaults miss much of it.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents date filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Most jobs start with the same cleaning steps, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and storage credentials come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Listing local files on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Without its native library, Hadoop spawns a process for every local file. Checksum files would double that.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # A single user needs no artifact isolation, and disabling it lets streaming queries share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings={**local_settings, **(settings or {})})
