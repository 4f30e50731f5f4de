"""Simulate executor loss within a single JVM."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output whenever a job starts within the block.

    On exit, assert that at least one stage was retried.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event, affected_job_ids = Event(), set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.02):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stage_ids = (
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, affected_job_ids))
        for stage_id in job.stageIds
    )
    stages = filter(None, map(status_tracker.getStageInfo, stage_ids))
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "No stage had to be run again."
