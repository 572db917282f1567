"""Where jobs keep checkpoints and written tables.

Both locations come from the session, so that on a cluster they resolve to the
shared storage the cluster is configured with:

* checkpoints (``DataFrame.checkpoint`` and streaming progress) live under the
  folder named by ``spark.checkpoint.dir``;
* written tables live under ``walletlens.output.dir`` when it is set, else under
  ``spark.sql.warehouse.dir``, the folder Spark itself uses for managed tables.

Only when a session names no checkpoint folder (a local session, as in tests)
is one derived from the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "walletlens.output.dir"


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") and not path.startswith("file://") else path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return _strip_scheme(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a folder below its output folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    path = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    Used where a frame feeds several jobs (size checks, then the report): the
    work before it runs once, and its lineage is cut, so a lost executor
    re-reads the checkpoint instead of recomputing from the raw exports.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
