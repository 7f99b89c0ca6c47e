"""SparkSession setup with the recommended settings for this library.

Operators never modify session settings, and any other Spark 4.1 session also works. Jobs decorated
with ``releasing_shuffles`` enable shuffle cleanup while they run, unless it is already configured.
"""

from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import SparkSession

# By default Spark keeps shuffle files until garbage collection, so a job with several shuffles
# would need enough disk space for all of them at once.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes the output files and splits skewed date partitions.
    "spark.sql.adaptive.enabled": "true",
    SHUFFLE_CLEANUP_KEY: "true",
    # Recording a Python call site for each expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state for previously seen records outgrows the heap; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

LOCAL_SETTINGS = {
    # In local mode all tasks share the driver heap, which defaults to 1 GB.
    "spark.driver.memory": "4g",
    # Allow small partitions so that small inputs still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the configured cluster, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("dropgate")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def releasing_shuffles(job: Callable) -> Callable:
    """Decorate a job to enable ``SHUFFLE_CLEANUP_KEY`` while it runs, unless already set."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
            return job(spark, *args, **kwargs)
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)

    return wrapper
