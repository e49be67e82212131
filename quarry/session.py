"""Session helpers: a tuned local session, checkpoint and work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "quarry") -> SparkSession:
    """A local session with the settings this library is tuned for.

    Adaptive execution stays on so joins are re-planned from runtime sizes
    (broadcast only when a side proves small) and skewed partitions are split.
    """
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHARED: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, so that they find it wherever the job was started from.

    Does nothing the second time in an application.  The archive lies among
    the files that Spark serves to its executors and removes at its end.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHARED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), f"{os.path.basename(package)}.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHARED.add(sc.applicationId)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the one that ``spark.checkpoint.dir`` names; where nothing is named,
    a folder in the session's warehouse, which all executors can reach too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    folder = named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for tables a job writes."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/quarry-{purpose}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize a frame as a Parquet table in the checkpoint folder and read it back.

    Used where later steps must see exactly the same rows (for example when
    numbering rows), where one result feeds several plans, and where
    recomputation after an executor loss must not change results.  The
    written table cuts the lineage; reading it back is columnar, so later
    steps read only the columns they use.  It is compressed well rather than
    fast, as such tables make up most of what large jobs write.
    """
    path = work_dir(df.sparkSession, "pinned")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", None) or os.environ.get("TZ", "UTC")
