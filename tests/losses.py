"""Simulate the loss of all executors in a local Spark session while queries are running."""

from concurrent.futures import ThreadPoolExecutor, wait

MAX_EXECUTOR_LOSSES = 10
_LOSS_INTERVAL_SECONDS = 3

# Use more tasks than cores so that an executor loss can hit a partially completed stage.
_SHUFFLE_PARTITIONS = 13
_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": str(_SHUFFLE_PARTITIONS),
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as the scheduler does for a lost executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


def run_with_executor_losses(spark, queries, data_dir):
    """Run the queries concurrently under repeated executor losses and return a future per query."""
    session = spark.newSession()
    for name, value in _SHUFFLE_CONF.items():
        session.conf.set(name, value)

    def run_query(query):
        return query(session, data_dir).toArrow().to_pylist()

    saw_stage_retry = False
    with ThreadPoolExecutor(len(queries)) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
        for _ in range(MAX_EXECUTOR_LOSSES):
            if wait(futures.values(), _LOSS_INTERVAL_SECONDS).not_done:
                if not saw_stage_retry:
                    _await_shuffle_readers(spark, futures.values())
                simulate_executor_loss(spark)
            saw_stage_retry = saw_stage_retry or _has_retried_stage(spark)
    assert saw_stage_retry, "No loss hit a running query"
    return futures


def _await_shuffle_readers(spark, futures):
    """Wait for pending shuffle-read tasks, since small queries spend most of their time between stages."""
    tracker = spark.sparkContext.statusTracker()
    while wait(futures, 0.01).not_done:
        for stage in filter(
            None, map(tracker.getStageInfo, tracker.getActiveStageIds())
        ):
            if (
                stage.numTasks
                == _SHUFFLE_PARTITIONS
                > stage.numActiveTasks + stage.numCompletedTasks
            ):
                return


def _has_retried_stage(spark):
    tracker = spark.sparkContext.statusTracker()
    recent_jobs = filter(
        None, map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup())[-100:])
    )
    stages = (
        tracker.getStageInfo(stage_id)
        for job in recent_jobs
        for stage_id in job.stageIds
    )
    return any(stage and stage.currentAttemptId for stage in stages)
