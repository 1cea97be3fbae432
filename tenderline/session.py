"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single forecast generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column takes longer than planning the rules.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is left to `spark-submit`."""
    builder = SparkSession.builder.appName("tenderline").config(
        map=DEFAULT_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
