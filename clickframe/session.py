"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# The JVM does not JIT-compile methods above this bytecode size, which projections over dozens of columns
# can exceed. With this limit set, Spark generates several small methods instead of one interpreted method.
_HUGE_METHOD_LIMIT_CONF = ("spark.sql.codegen.hugeMethodLimit", "8000")


def configure_for_wide_tables(spark: SparkSession) -> SparkSession:
    """Limit generated method size to allow JIT compilation, unless a limit is already configured."""
    if spark.conf.get(_HUGE_METHOD_LIMIT_CONF[0], None) is None:
        spark.conf.set(*_HUGE_METHOD_LIMIT_CONF)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("clickframe")
    if master:
        builder = builder.master(master)
    return configure_for_wide_tables(
        builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    )
