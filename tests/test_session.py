from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from salesmart.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    create_scratch_dir,
    get_shared_dir,
)


def test_scratch_dirs_are_unique_and_created_under_shared_dir(spark):
    first, second = (Path(create_scratch_dir(spark, "work")) for _ in range(2))
    assert first != second and first.is_dir()
    assert first.parent == Path(spark.conf.get(CHECKPOINT_SETTING))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    start_barrier = Barrier(2, timeout=30)

    def job():
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "finance")
    assert run_concurrently(spark, [job, job]) == ["finance", "finance"]


def test_job_exception_is_raised_after_other_jobs_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: finished.append(True)])
    assert finished
