"""Where jobs write their tables.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can reach them and they survive executor loss. Only
when the session has no such folder (a local run or a test) is a fresh
temporary one created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only if none is set."""
    sc = spark.sparkContext
    configured = sc.getConf().get(_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"{_CONF} must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="panelspark-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable output folder of one job, keyed by its input folder when given.

    Rewritten in place by each run over the same input; outputs of different
    inputs never share a folder.
    """
    base = f"{shared_dir(spark)}/panelspark/{name}"
    if source is None:
        return base
    import hashlib

    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/src-{tag}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so a failed run leaves older ones intact."""
    return f"{output_dir(spark, name)}/run-{uuid.uuid4().hex}"


#: Version of what stateful jobs store; state of another version is left alone.
STATE_VERSION = 3


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """Checkpoint and store folder of a stateful job over one input folder.

    Keyed by the input path, so state built from one landing folder is never
    resumed against another.
    """
    return output_dir(spark, f"{name}-{STATE_VERSION}", source)
