"""Session settings and shared folders.

Jobs read the shared folder for durable intermediate tables from the session's
``spark.checkpoint.dir``. Only a local session without that setting (a test or
a laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: a fixed session time zone (timestamps are
# stored without zone), adaptive execution with skew-join splitting for the
# hot card/client keys, and the Arrow path for pandas batches.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "ledgerline") -> SparkSession:
    """A local session configured as the jobs expect (tests, single machine)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    ship_package(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Taken from the session (``spark.checkpoint.dir`` or an explicit
    ``setCheckpointDir``). A local session without one gets a new private
    folder; a cluster session without one is an error, because a
    machine-local folder would not survive a lost executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    root = checkpoint_dir(spark)
    return f"{root}/ledgerline-{purpose}-{uuid.uuid4().hex[:12]}"


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> str:
    local = to_local_path(path)
    os.makedirs(local, exist_ok=True)
    return local


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = "ledgerline") -> None:
    """Make a Python package importable by the session's Python workers.

    Jobs that run Python inside tasks (``mapInPandas``, ``foreachBatch``
    helpers) reference their functions by module. For a session whose shared
    folder is on the local file system, the package is zipped there once and
    added with ``addPyFile``; a cluster session is expected to receive the
    package at submission (``--py-files`` or an installed wheel).
    """
    import importlib
    import zipfile

    sc = spark.sparkContext
    key = (sc.applicationId, package)
    if key in _SHIPPED:
        return
    if not is_local_path(checkpoint_dir(spark)):
        return
    module = importlib.import_module(package)
    pkg_dir = os.path.dirname(os.path.abspath(module.__file__))
    base = os.path.dirname(pkg_dir)
    folder = ensure_local_dir(scratch_folder(spark, "pyfiles"))
    target = os.path.join(folder, f"{package}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def materialize(df, purpose: str):
    """Write a DataFrame once as Parquet under the shared folder and read it back.

    Used where several branches of a plan read the same expensive rows: the
    lineage is cut at a reliable copy that survives lost executors, and the
    readers get a columnar, prunable scan.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema):
    """An empty table that the planner knows to be empty, so that joins with it cost nothing."""
    return spark.createDataFrame([], schema).where("false")


# A stored set of up to this many keys is sent whole to every task, some 100 MB at most.
SMALL_SET = 3_000_000


def stored_set(keys, purpose: str):
    """A set of keys computed once, for joins with large tables.

    A set of exceptions is small even for large tables. Then the join brings it to
    the rows, which stay where they are; a larger set is joined like any table.
    """
    kept = materialize(keys, purpose)
    return kept.hint("broadcast") if kept.count() <= SMALL_SET else kept


def in_parallel(*tasks, workers: int = 6) -> list:
    """Run independent Spark jobs side by side; raise if any failed. Returns their results in order."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]
