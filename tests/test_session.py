"""The shared folder of written tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ordersight.session import shared_root


def test_clusters_need_a_shared_folder():
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default),
                              sparkContext=SimpleNamespace(master="spark://somewhere:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(cluster)
