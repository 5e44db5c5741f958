"""Where jobs write."""

from __future__ import annotations

from lakestage.plans.workspace import CHECKPOINT_SETTING, new_deployment, new_run_folder, shared_root


def test_runs_write_beneath_the_shared_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get(CHECKPOINT_SETTING).rstrip("/")
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
    cfg = new_deployment(spark, "x", env="Ev", username="User")
    assert cfg.root.startswith(root + "/") and cfg.namespace("curated") == "ev_curated"
