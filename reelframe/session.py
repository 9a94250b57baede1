"""Session settings and shared folders.

Callers own their ``SparkSession``; the library never changes its SQL
settings.  ``build_session`` is a convenience for command-line runs and tests
with the settings the jobs are tuned for (AQE with skew-join splitting, UTC
time zone, Arrow batches for pandas UDFs, no web UI).

Everything a job writes (derived tables, models, streaming progress) lives in
the shared folder the cluster names in ``spark.checkpoint.dir``, so that a
lost executor or a restarted driver finds it again.  A local folder is only
made up when the session runs in local mode and no folder is configured.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

#: Settings the jobs are designed for.  AQE coalesces tiny shuffle partitions,
#: converts joins to broadcast when the measured side is small, and splits
#: skewed partitions of sort-merge joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reelframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    hpath, fs = file_system(spark, path)
    return bool(fs.exists(hpath))


def listed_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Length and modification time of every file at or below ``path``."""
    hpath, fs = file_system(spark, path)
    files = {}
    if fs.exists(hpath):
        found = fs.listFiles(hpath, True)
        while found.hasNext():
            f = found.next()
            files[f.getPath().toString()] = (f.getLen(), f.getModificationTime())
    return files


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    When neither is set, a fresh temporary folder is used, but only in local
    mode: on a cluster a machine-local folder would vanish with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    local = tempfile.mkdtemp(prefix="reelframe-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, source_root: str) -> str:
    """Folder for the tables derived from the inputs under ``source_root``.

    One subfolder per input root of the folder that ``spark.checkpoint.dir`` names, so jobs over
    different inputs never overwrite each other's tables, and a later session finds them again.
    """
    path, system = file_system(spark, source_root)
    tag = hashlib.sha1(system.makeQualified(path).toString().encode()).hexdigest()[:12]
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)
    return f"{base.rstrip('/')}/reelframe/{tag}"
