"""Tests for materialized results and the shared working directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from quayside.workspace import materialize, get_shared_folder, temporary_results
from tests.support import collect_sorted_rows


def ids(df):
    return [row[0] for row in collect_sorted_rows(df)]


def test_temporary_results_are_written_to_shared_folder_and_deleted_on_exit(spark):
    retained_df = materialize(spark.range(3))
    with temporary_results():
        temp_files = [
            Path(url.removeprefix("file://"))
            for url in materialize(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in temp_files)
    assert all(
        file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        for file in temp_files
    )
    assert not any(file.exists() for file in temp_files)
    assert ids(retained_df) == [0, 1, 2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs://names/shared/"
    assert get_shared_folder(session) == "hdfs://names/shared"
