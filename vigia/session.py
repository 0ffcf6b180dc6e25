"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write below the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). The library never picks a local
temporary folder by itself; callers that run locally (tests, the command line) set the setting first.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew handling, Arrow transfer.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # An object that repeats a key is still an object; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings fixed when the session starts: concurrent jobs (the report cycle, per-batch stream
# outputs) share executors fairly instead of queueing behind the first one.
STARTUP_CONF: dict[str, str] = {
    "spark.scheduler.mode": "FAIR",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vigia",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` is only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **STARTUP_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended(spark)
    return spark


def apply_recommended(spark: SparkSession) -> None:
    """Apply the SQL settings the jobs rely on to an existing session (UTC above all)."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.streaming.stateStore"):
            continue
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables (``spark.checkpoint.dir``).

    A local session that names none uses a folder inside its warehouse folder; on a cluster that is
    an error, since executors could not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the work folder; ``unique`` appends a fresh id so runs never collide."""
    segs = [work_root(spark), *parts]
    if unique:
        segs.append(uuid.uuid4().hex)
    return "/".join(s.strip("/") if i else s for i, s in enumerate(segs))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Survives the loss of executors, unlike a local checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_python_code() -> None:
    """Send this package's functions to Python workers by value.

    Pandas functions defined here then run on executors that do not have the package installed
    (no ``--py-files`` needed); built-in expressions are unaffected.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["vigia"])
