"""Write folders come from the session's shared checkpoint folder, one fresh folder per run."""

import os

from millwright.session import cluster_conf, run_dir, shared_dir


def test_run_dirs_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "probe"), run_dir(spark, "probe")
    assert a != b
    assert a.startswith(f"{base}/millwright/probe/") and b.startswith(f"{base}/millwright/probe/")
    assert os.path.isdir(a.removeprefix("file:")) and not os.listdir(a.removeprefix("file:"))


def test_cluster_conf_turns_on_adaptive_skew_handling():
    conf = cluster_conf(100)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "100"
    assert conf["spark.sql.session.timeZone"] == "UTC"
