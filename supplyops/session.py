"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
INPUT_BYTES_PER_SHUFFLE_PARTITION = 16 * 1024**2
MAX_SHUFFLE_PARTITIONS = 200_000

# These settings do not affect results. Each is applied only if the cluster has not already set it.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above this limit, additional scan tasks only produce smaller shuffle blocks.
    "spark.sql.files.maxPartitionNum": "100000",
    # Lets identical stages reuse compiled code across jobs.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Local mode tuning, where a table is thousands of small files on a fast disk: skip checksum
# files, list files on the driver instead of in a Spark job, and cache compiled code across jobs.
LOCAL_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "supplyops",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the ``spark-submit`` master is used."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if _is_local_master(master) else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        set_if_unset(spark, key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return _is_local_master(spark.sparkContext.master)


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but never splits those of a window or
    an aggregation, so the initial partition count has to scale with the data.
    """
    target_partitions = min(
        input_bytes // INPUT_BYTES_PER_SHUFFLE_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    num_partitions = max(target_partitions, spark.sparkContext.defaultParallelism)
    set_if_unset(spark, "spark.sql.shuffle.partitions", str(num_partitions))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that short stages can use otherwise idle cores.

    Returns the results in input order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def trim_driver(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS. Return whether the JVM supports this.

    Running many short queries causes heavy JIT compilation, and the C allocator retains the memory it used.
    """
    java_lang = spark._jvm.java.lang
    arguments = spark.sparkContext._gateway.new_array(java_lang.Object, 4)
    arguments[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Use reflection: the implementing class is not exported, so Py4J cannot call it directly.
    methods = java_lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            java_lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JError:
        return False
    return True


def set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"
