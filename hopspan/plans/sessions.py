"""Run a DataFrame with config overrides that are isolated from the caller's session."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hopspan.plans.sizing import partitions_for

# Cache of derived JVM sessions, keyed by the caller's session and then by partition count.
_private_sessions: WeakKeyDictionary = WeakKeyDictionary()


def session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session with the config of `spark`, overridden by `settings`.

    File scans use the config of the session that created them.
    """
    session = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if not key.startswith("spark.") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Bind `df` to a clone of its session with `settings` applied."""
    session = df.sparkSession._jsparkSession.cloneSession()
    for key, value in settings.items():
        session.conf().set(key, value)
    return _bind_to_session(session, df)


def with_fixed_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Bind `df` to a session that uses exactly `num_partitions` in every shuffle.

    An aggregate's output is then co-partitioned with a cached table that has the same
    partitioning, so joining them needs no extra shuffle. AQE coalescing would break that.
    """
    session_cache = _private_sessions.setdefault(df.sparkSession, {})
    if num_partitions not in session_cache:
        session_cache[num_partitions] = _get_fixed_partition_session(
            df.sparkSession, num_partitions
        )
    return _bind_to_session(session_cache[num_partitions], df)


def with_partitions_for_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Size every shuffle of `df` for `row_count`, and disable AQE to avoid replanning overhead."""
    return with_fixed_partitions(df, partitions_for(df.sparkSession, row_count))


def restore_caller_settings(df: DataFrame) -> DataFrame:
    """Undo `with_settings` and `with_fixed_partitions`."""
    return _bind_to_session(df.sparkSession._jsparkSession, df)


def _get_fixed_partition_session(
    spark: SparkSession, num_partitions: int
) -> JavaObject:
    settings = spark.conf.getAll | {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Inferring filters through the many aliases of an iterative plan costs more than it saves.
        "spark.sql.constraintPropagation.enabled": "false",
        # These two settings let identical stages of all loops reuse one generated class.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # Loops checkpoint each result, so shuffle files can be deleted without waiting for GC.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    session = spark._jsparkSession.newSession()
    conf = session.conf()
    for key, value in settings.items():
        if not key.startswith("spark.") or conf.isModifiable(key):
            conf.set(key, value)
    return session


def _bind_to_session(session: JavaObject, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(session, df._jdf.logicalPlan()), spark)
