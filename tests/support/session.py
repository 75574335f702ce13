"""Spark session and data folder helpers for the tests."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from gridsheaf.plans.joins import BROADCAST_LIMIT_SETTING
from gridsheaf.session import build_session

# Forces small test data to use the join strategies chosen for data too large to broadcast.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "128",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# The tests run many short jobs, which are fastest with a small heap and the C2 compiler disabled.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms1g -Xmn256m -XX:MetaspaceSize=512m"
    " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


def create_local_session() -> SparkSession:
    """Create a small local session in a time zone far from UTC to expose time zone dependence."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_data_folder(name: str) -> str:
    """Return the path of the named landing area under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))
