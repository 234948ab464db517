"""Session settings and the shared work folder.

Library functions never create a session; callers pass theirs.  ``build_session``
is a convenience for the command line and for local runs.  ``work_dir`` names
the shared folder jobs write intermediate tables, stream checkpoints and
published files under: the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs on any cluster size: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
# Whether Spark deletes a query's shuffle files as soon as the query ends.
FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "lodgelens", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line use)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without that setting, a fresh temporary folder is
    created and registered as the checkpoint folder; on a cluster the
    setting is required, because a machine-local folder is not visible to
    the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="lodgelens-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder below the session's shared
    work folder and return the table read back.

    That cuts the plan's lineage, so a lost executor costs a re-read, and values
    that depend on the partition layout stay the same for every later use.
    Nothing reads the write's shuffle files again, so they are freed at its end
    and long jobs hold one step's files at a time.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/work/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLE_FILES, None)
    spark.conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLE_FILES)
        else:
            spark.conf.set(FREE_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)
