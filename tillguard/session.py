"""SparkSession setup and helpers for caching, configuration and concurrent actions."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_LOCAL_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Query planning and codegen dominate runtime on small data. These three settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_DEFAULTS_LOCK = Lock()
_DEFAULTS_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession for development and tests. Use ``spark-submit`` on clusters."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillguard")
    spark = builder.config(map={**_LOCAL_CONF, **(settings or {})}).getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so partitions can be recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults for unset config keys, unsetting each when the last context that uses it exits."""
    with _DEFAULTS_LOCK:
        managed_keys = [
            key
            for key in settings
            if _DEFAULTS_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _DEFAULTS_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in managed_keys:
                _DEFAULTS_REF_COUNTS[spark, key] -= 1
                if not _DEFAULTS_REF_COUNTS[spark, key]:
                    del _DEFAULTS_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
