"""Test helper for capturing Spark job metrics for a block of code."""

import uuid
from collections import Counter
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

_JOB_GROUP_KEY = "spark.jobGroup.id"


@contextmanager
def capture_job_metrics(spark):
    """Yield a counter populated on exit with shuffle write records and bytes, and result size."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty(_JOB_GROUP_KEY, job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty(_JOB_GROUP_KEY, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        try:
            stage = status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # A full status store evicts skipped stages first, even recent ones. They ran no tasks.
            if error.java_exception.getMessage() != f"No stage with id {stage_id}":
                raise
            continue
        for metric_name in ("shuffleWriteRecords", "shuffleWriteBytes", "resultSize"):
            metrics[metric_name] += getattr(stage, metric_name)()
