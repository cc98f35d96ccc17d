"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "squall",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    Timestamps are UTC instants throughout, so the session time zone is UTC.
    AQE stays on so shuffle partition counts and join strategies adapt to the
    real sizes at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop filesystem that holds ``path``, and the path as it takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any Hadoop filesystem."""
    files, where = file_system(spark, path)
    return files.exists(where)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared work folder (``spark.checkpoint.dir``).

    On a cluster this setting names a shared filesystem folder that every
    executor can reach; jobs that must cut lineage or stage output use it.
    When it is unset in a local session (a test, a laptop) a fresh folder is
    created and registered, so later calls in the same session agree; on a
    cluster an unset folder is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="squall-work-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")
