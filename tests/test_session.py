import threading

import pytest

from tenderlens.session import meanwhile


def test_background_task_runs_concurrently_and_inherits_job_description(spark):
    barrier = threading.Barrier(2, timeout=30)
    job_descriptions = []

    def record_job_description():
        barrier.wait()
        job_descriptions.append(
            spark.sparkContext.getLocalProperty("spark.job.description")
        )

    spark.sparkContext.setJobDescription("nightly")
    with meanwhile(spark, record_job_description):
        barrier.wait()
    spark.sparkContext.setJobDescription(None)
    assert job_descriptions == ["nightly"]


def test_background_exception_propagates_when_block_returns(spark):
    def run():
        with meanwhile(spark, lambda: 1 / 0):
            return "finished"

    with pytest.raises(ZeroDivisionError):
        run()


def test_waits_for_background_task_when_block_raises(spark):
    counts = []
    with pytest.raises(KeyError), meanwhile(
        spark, lambda: counts.append(spark.range(5).count())
    ):
        raise KeyError
    assert counts == [5]
