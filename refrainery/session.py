"""SparkSession builder and default configuration tuned for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint often, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Streaming state grows with the data, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A job runs hundreds of small stages, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "refrainery", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence: ``settings``, then ``spark-submit`` options, then ``DEFAULT_SPARK_CONF``."""
    overrides = list((settings or {}).items())
    # The JVM needs its memory settings at launch, and spark-submit options are only visible once it is running.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName(name).setAll(overrides)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
