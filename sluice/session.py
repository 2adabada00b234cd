"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from sluice.functions.envelope_decode import DUPLICATE_KEYS_CONF

# Settings for the jobs: adaptive execution (runtime coalescing and skew-join
# splitting), UTC session time, JSON repeated names keeping the last value, and
# no Python call-site capture per column function (the decoders build several
# thousand column expressions).
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    DUPLICATE_KEYS_CONF: "true",
}


def build_session(master: str | None = None, app_name: str = "sluice",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (the UI stays off)."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder (``spark.checkpoint.dir``).

    Job outputs that cut lineage, streaming checkpoints and intermediate tables
    live here.  On a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor; a
    single-machine session (``local`` master) gets a fresh temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="sluice-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


_MADE: set[str] = set()


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    path = f"{work_dir(spark)}/sluice-runs/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``run_dir`` named in this process, once nothing reads it any more."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made by run_dir in this process")
    _MADE.discard(path)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
