"""Where checkpoints go."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from walletlens.sources.storage import checkpoint_root


def _session(master: str, configured: str | None) -> MagicMock:
    spark = MagicMock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.getConf.return_value.get.return_value = configured
    spark.conf.get.return_value = "/warehouse"
    return spark


def test_a_cluster_needs_a_shared_checkpoint_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("yarn", None))
    assert checkpoint_root(_session("yarn", "hdfs://name/checkpoints")) == "hdfs://name/checkpoints"
    assert checkpoint_root(_session("local[8]", None)) == "/warehouse/_checkpoints"
