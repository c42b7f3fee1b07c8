"""Session defaults and the shared working folder.

Every job in this package runs on a session built by the caller. ``build_session`` is a
convenience for scripts; it turns on adaptive execution (runtime broadcast of sides that
turn out small, skew-join splitting, partition coalescing) and pins the SQL time zone to UTC.
The calendar expressions in :mod:`starloom.functions.time` do not depend on the session zone,
so a session configured differently still gives UTC results.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for staged and intermediate data: the session's checkpoint folder.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can reach; a cluster
    session without one is an error. Only a local session without one gets a fresh local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="starloom-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below :func:`workspace` for one run of one job."""
    return f"{workspace(spark)}/starloom/{label}-{uuid.uuid4().hex[:12]}"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return spark.sparkContext.getCheckpointDir() is not None


def cut_lineage(df, eager: bool = True):
    """Materialise ``df`` in the shared checkpoint folder and return a plan that reads it back.

    Used where a result is read more than once or where its lineage would otherwise reach back
    into the data being replaced. Requires the session's checkpoint folder (see :func:`workspace`).
    """
    workspace(df.sparkSession)
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        df.sparkSession.sparkContext.setCheckpointDir(workspace(df.sparkSession))
    return df.checkpoint(eager=eager)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively. Only for folders the caller created earlier in the same run
    (staging data of one job); never call it on an input or output location."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
