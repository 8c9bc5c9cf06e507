"""Test Spark session configuration and the staging directory shared by all executors."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from starmill.operators.staging import materialize, get_staging_dir, stage
from starmill.session import DEFAULT_SPARK_CONF, tuned


@pytest.mark.parametrize("keep", [materialize, stage])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/*"))
    materialized_df = keep(spark.range(10))
    (new_dir,) = set(checkpoint_dir.glob("*/*")) - existing_dirs
    assert list(new_dir.glob("part-*"))
    assert materialized_df.count() == 10


def test_cluster_does_not_fall_back_to_local_staging_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_tuned_temporarily_applies_defaults_only_to_unset_keys(spark):
    user_set_key = "spark.sql.adaptive.skewJoin.enabled"
    unset_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = spark.newSession()
    session.conf.set(user_set_key, "false")
    session.conf.unset(unset_key)
    with tuned(session):
        assert (session.conf.get(user_set_key), session.conf.get(unset_key)) == (
            "false",
            DEFAULT_SPARK_CONF[unset_key],
        )
    assert (session.conf.get(user_set_key), session.conf.get(unset_key, None)) == (
        "false",
        None,
    )
