"""Session setup, shared scratch storage and concurrent Spark actions."""

import io
import re
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache
from pathlib import Path
from typing import Any, TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SEED = 42
MAX_CONCURRENT_ACTIONS = 12
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model fitting runs many short queries, so cache their generated code and skip per-expression call-site lookups.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state retains every processed request ID, which outgrows the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    app_name: str = "scoreloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also accepts any caller-supplied session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="scoreloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/scoreloom-{purpose}-{uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, supporting any URI scheme Spark can read."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether a path exists or a glob pattern has any matches."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return bool(file_system.globStatus(jvm_path))


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as a manifest, overwriting any existing file."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes())


@lru_cache(maxsize=1)
def distribute_library(spark: SparkSession) -> None:
    """Ship the library source to executors via the shared folder, so it need not be installed on them."""
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    write_file(spark, path, buffer.getvalue())
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.deleteOnExit(jvm_path)
    spark.sparkContext.addPyFile(file_system.makeQualified(jvm_path).toString())


def require_input(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` if an input is missing, so the job fails before writing any output."""
    if not path_exists(spark, pattern):
        raise FileNotFoundError(f"There is no input at {pattern}")


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = new_scratch_path(spark, purpose)
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    if (temp_folders := _scoped_folders.get()) is None:
        file_system.deleteOnExit(jvm_path)
    else:
        temp_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch tables and temporary folders created inside the block and delete them on exit."""
    temp_folders: list[str] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            file_system, jvm_path = hadoop_path(spark, folder)
            file_system.delete(jvm_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table (see ``create_temp_folder``) and read it back.

    This truncates lineage in a way that survives executor loss. It also enables column pruning in later passes and
    gives Spark accurate size statistics.
    """
    return keep_only_result(rows.sparkSession, lambda: rows)


def keep_only_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    folder = create_temp_folder(spark, "scratch")
    with scratch_scope(spark):
        result_df = compute()
        result_df.write.parquet(folder, mode="append")
    return spark.read.schema(result_df.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor memory and disk for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def for_iterating(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and checkpoint the input of an estimator that runs hundreds of iterations.

    Each iteration incurs per-task overhead and ships the query plan and column metadata to every task, so both are
    dropped here. Small inputs get few partitions, and large inputs get at least one per core.
    """
    get_shared_folder(rows.sparkSession)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(num_cores, row_count // MIN_ROWS_PER_TASK),
        row_count // MAX_ROWS_PER_TASK,
    )
    for name in rows.columns:
        rows = rows.withMetadata(name, {})
    return rows.repartition(num_partitions).checkpoint()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently so their stages share the cluster."""
    with ThreadPoolExecutor(max(1, min(max_workers, MAX_CONCURRENT_ACTIONS))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted state or settings, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
