from types import SimpleNamespace

import pytest

from starledger.jobs.warehouse import warehouse_load
from starledger.sources.workspace import output_folder, get_checkpoint_dir


def session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_output_folder_defaults_to_unique_path_under_checkpoint_dir():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = output_folder(cluster_session, "job")
    second_path = output_folder(cluster_session, "job")
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path
    assert output_folder(cluster_session, "job", "s3a://chosen/") == "s3a://chosen"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, {}))


def test_job_rejects_input_path_as_output(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot be its output"):
        warehouse_load(spark, tmp_path, f"file://{tmp_path}/")
