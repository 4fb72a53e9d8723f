"""Session settings and the shared work folder.

Jobs that write tables or need to cut lineage use the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage; only in local mode does the library create a folder of its
own when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle sizes at run time, and UTC keeps epoch-second conversions stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "eventide") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is configured."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating one only for a local master."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    made = tempfile.mkdtemp(prefix="eventide-ckpt-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names; other failures raise."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller has made itself in this run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def ready(spark: SparkSession) -> SparkSession:
    """Give the session a work folder and let its Python workers import this package.

    The second part matters where the package runs from a source folder that
    is not on the workers' path; an installed package is found anyway.
    """
    ensure_checkpoint_dir(spark)
    source = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if source not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([source, *filter(None, paths)])
    return spark


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared work folder, unique to this call."""
    root = ensure_checkpoint_dir(spark)
    name = "-".join(parts) if parts else "work"
    return os.path.join(root.rstrip("/"), "eventide", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Unlike a checkpoint it starts with fresh size estimates, which loops of
    joins need: carried-over estimates multiply with every join.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
