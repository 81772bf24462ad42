"""Spark session helpers and the shared scratch directory used by jobs."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce per-query overhead: skip call site capture for each column and share generated code across streams.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")

_log = logging.getLogger(__name__)
_settings_lock = threading.RLock()


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS`` and ``settings``.

    If ``master`` is not given, it is left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set, and unset them on exit."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def stream_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_stream: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the stream from ``read_stream``, bound to ``spark`` but scanned with its own isolated ``settings``.

    A file source plans each micro-batch with the current config of the session that created it, not the
    config its query started with. The source is therefore created in a separate session and shared through
    a global temp view.
    """
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        # Spark rejects changes to SparkContext settings, which both sessions already share.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    read_stream(isolated_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="footfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the scratch directory, logging it so it can be found later."""
    path = f"{get_scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _log.info("%s: %s", name, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory so it survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all results."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
