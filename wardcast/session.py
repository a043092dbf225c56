"""SparkSession setup and cluster utilities: the shared work directory and shipping this package to executors."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_applications_with_package: set[str] = set()


def build_session(
    app_name: str = "wardcast", conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for wardcast jobs. They also run in any other session, in any time zone."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Over TCP, delayed ACKs add about 40 ms to every short Python task.
        "spark.python.unix.domain.socket.enabled": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (conf_overrides or {}))
        .getOrCreate()
    )


@contextmanager
def use_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL config defaults for keys the user has not set."""
    applied_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in applied_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardcast-"))
    return sc.getCheckpointDir()


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/wardcast/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint that survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def with_short_query_session(df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to a new session tuned for hundreds of short queries with predictable plans.

    AQE replanning after each stage takes longer than running such a query. The caller's session is unchanged.
    """
    spark = df.sparkSession.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.codegen.wholeStage", False)
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    app_id = spark.sparkContext.applicationId
    if app_id in _applications_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    folder = Folder(spark, make_work_path(spark, "package"))
    archive_name = f"wardcast-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
    _applications_with_package.add(app_id)


def _add_sources(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
