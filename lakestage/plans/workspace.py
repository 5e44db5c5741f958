"""Where jobs write: a fresh folder under the cluster's shared work folder.

The shared folder is the session's ``spark.checkpoint.dir``, which a cluster
points at storage every executor can reach.  A missing setting is an error,
because a machine-local folder would lose data when an executor goes away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from lakestage.catalog.layers import LayerConfig

CHECKPOINT_SETTING = "spark.checkpoint.dir"
DEFAULT_ENV = "evlake"
DEFAULT_USER = "pipeline"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder on shared storage when the session is built")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, beneath the shared work folder."""
    return f"{shared_root(spark)}/lakestage/{purpose}-{uuid.uuid4().hex[:12]}"


def new_deployment(spark: SparkSession, purpose: str, env: str = DEFAULT_ENV,
                   username: str = DEFAULT_USER) -> LayerConfig:
    """Layer configuration rooted in a fresh run folder."""
    return LayerConfig(env=env, username=username, base_path=new_run_folder(spark, purpose))
