"""Test scratch directory locations and Spark session configuration."""

from types import SimpleNamespace

import pytest

from matchlake.errors import MatchlakeError
from matchlake.session import new_scratch_dir, overriding, configure_session


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark)
    second = new_scratch_dir(spark)
    assert first != second and first.startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MatchlakeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_configure_session_preserves_user_settings(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with overriding(spark, {key: "false"}):
        assert configure_session(spark).conf.get(key) == "false"
    assert spark.conf.get(key) == "true"
