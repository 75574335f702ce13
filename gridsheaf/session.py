"""Build a Spark session tuned for report files. The library also works with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join keys (units or owners) across tasks, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Report text compresses about tenfold, and most report files are a few kilobytes.
    "spark.sql.files.openCostInBytes": "128k",
    # Small Arrow batches let decompression start while more files are still being read.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Jobs share generated parsing code; caching it also preserves its JIT optimisations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` extend and override the recommended settings."""
    builder = SparkSession.builder.appName("gridsheaf")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
