"""Spark sessions tuned for streaming state size. A stream inherits these settings from the session that reads it."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablegate.sessions import create_isolated_session

_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session with few shuffle partitions for small state, such as one row per day.

    Each state partition writes files in every micro-batch, even if it is empty.
    """
    return create_isolated_session(spark, _SMALL_STATE_SETTINGS)


def create_large_state_session(spark: SparkSession) -> SparkSession:
    """Create a session for state that grows with the data, storing it in RocksDB instead of on the executor heap."""
    return create_isolated_session(spark, _ROCKSDB_STATE_SETTINGS)
