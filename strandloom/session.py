"""SparkSession builder with recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even 1 MB of compressed sequence data is expensive to process, so allow smaller coalesced partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Clean up unreferenced checkpoints, which long-running streaming queries rely on.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A workflow generates hundreds of classes and reuses them on every loop iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds every read ID, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override the recommended ones; `spark-submit` may set the master."""
    conf = SparkConf().setAppName("strandloom").setAll([*RECOMMENDED_SETTINGS.items()])
    conf.setAll([*(settings or {}).items()])
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
