"""Where jobs keep the tables they write between steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor shares, as the session names it.

    ``spark.checkpoint.dir`` wins, then a checkpoint folder set on the running
    context. A local session with neither gets a fresh folder on this machine
    (every task runs here); a cluster session must name one.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share; "
                "jobs write their intermediate and output tables there"
            )
        base = tempfile.mkdtemp(prefix="tillroll-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


_UNITS = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast-join threshold in bytes; -1 when broadcasting is off."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    if text.startswith("-"):
        return -1
    number = text.rstrip("bkmgtiy")
    unit = text[len(number):][:1] or "b"
    return int(float(number) * _UNITS.get(unit, 1))
