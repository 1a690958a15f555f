"""Spark session setup, configurable size limits and the shared directory for intermediate data."""

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchcast.errors import JobError
from pitchcast.sources import files

# Thresholds at which operators switch from their small-data plan to their large-data plan. Each
# can be overridden with ``spark.pitchcast.<name>``. Only the last two affect results.
DEFAULT_LIMITS = {
    "broadcastBytes": 32 << 20,
    "broadcastNodes": 2_000_000,
    "collectRows": 5_000,
    "taskRows": 2_000_000,
    "sortRows": 1_000_000,
    "batchBytes": 256 << 30,
    "foldWidth": 16,
    "foldBytes": 4 << 30,
    "parallelFits": 18,
    "heldNodes": 24_000_000,
    "forestRows": 1_000_000,
    "smallFitRows": 20_000,
}
_MAX_THREADS = 32
_LIBRARY_ARCHIVE = "pitchcast-library.zip"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # HotSpot does not JIT-compile methods above this size. Validating all 18 features in one
    # stage hits the limit and runs three times slower than when Spark splits the generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``overrides`` and spark-submit settings override the defaults."""
    conf = SparkConf().setAll(list((overrides or {}).items()))
    for key, value in {"spark.app.name": "pitchcast", **SESSION_DEFAULTS}.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(f"spark.pitchcast.{name}", str(DEFAULT_LIMITS[name])))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes
    when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise JobError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="pitchcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if (
        checkpoint_dir is None
        or urlparse(shared_dir).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint``, but use Parquet for compression, size statistics and column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    sc = spark.sparkContext
    if any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently."""
    pool = ThreadPoolExecutor(_MAX_THREADS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
