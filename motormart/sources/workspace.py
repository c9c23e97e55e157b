"""Where built tables, stream checkpoints and serving copies are written.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that a lost executor never takes a built table with
it and lineage can be cut by writing and reading back. When the setting is
unset, a local session (tests, a laptop) gets a fresh temporary folder; a
cluster session must name one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "spark.checkpoint.dir is unset; name a shared folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="motormart-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one build or stream."""
    return f"{checkpoint_root(spark)}/motormart/{purpose}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """All source timestamps are UTC; parsing and date extraction assume a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
