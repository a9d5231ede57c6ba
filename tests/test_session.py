from types import SimpleNamespace

import pytest

from kpiforge.session import shared_dir


def test_cluster_without_shared_folder_is_an_error():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    settings = {}
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=settings.get))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
    settings["spark.checkpoint.dir"] = "hdfs://host/shared/"
    assert shared_dir(session) == "hdfs://host/shared"
