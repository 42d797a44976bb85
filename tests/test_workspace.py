from pathlib import Path
from unittest.mock import Mock

import pytest

from tallycast.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    checkpoint,
    get_shared_folder,
)


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    paths_before = set(Path(shared_folder).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(shared_folder).glob("*/rdd-*")) - paths_before
    assert all(
        shared_folder in path for path in materialize(checkpointed_df).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)
