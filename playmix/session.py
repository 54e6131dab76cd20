"""Spark configuration and session setup for the playmix jobs.

Each group of settings is applied by the code that needs it, so jobs also run safely in a caller-provided session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Totals are joined back to rows, so a hot key shows up as a skewed join partition. Always split it.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# A feed page or text value can be hundreds of KB, so the default batch sizes would exceed task memory.
WIDE_ROW_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Keep streaming state that is never evicted on disk rather than on the heap.
LARGE_STATE_CONF = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE}

# A task keeps one file open per output partition. It falls back to sorting, which may spill, only above this limit.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

STARTUP_CONF = {
    # A micro-batch or one season of a backfill uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Most joins have one pre-aggregated side. When it is small, a shuffled hash join avoids sorting the plays.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Adaptive execution regenerates the plan description after every stage, and wide aggregations have long plans.
    "spark.sql.ui.explainMode": "simple",
}


def set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values already set by the caller or the cluster."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``set_conf_defaults`` for the duration of the ``with`` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    set_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration take precedence over ``TUNING_CONF``."""
    builder = SparkSession.builder.appName("playmix").config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_conf_defaults(spark, TUNING_CONF)
    return spark
