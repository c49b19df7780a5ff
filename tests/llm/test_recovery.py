"""Test that operators that release shuffles and broadcasts early can recompute results after executor loss."""

import pytest

from shiftwise.llm.jaccard_join import similarity_classes
from shiftwise.llm.pitman_yor import PitmanYorModel, Settings
from shiftwise.llm.substring_dedup import remove_repeats
from tests.llm import corpora


def language_model_scores(docs):
    return PitmanYorModel.fit(docs, Settings(burn_in=1, n_samples=2)).score(docs)


def simulate_shuffle_loss(spark):
    """Unregister all shuffle outputs of the only executor, as Spark does on executor loss."""
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )


def collect_with_task_count(df, job_group):
    sc = df.sparkSession.sparkContext
    sc.setJobGroup(job_group, job_group)
    rows = corpora.sort_rows(df.collect())
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return rows, sum(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


@pytest.mark.parametrize(
    "operator", [similarity_classes, remove_repeats, language_model_scores]
)
def test_recomputes_same_results_after_shuffle_loss(spark, operator):
    rows = [
        (doc_id, f"{corpora.random_words(doc_id % 7, 200)} end{doc_id}")
        for doc_id in range(20)
    ]
    result = operator(corpora.table(spark, [*rows, *corpora.EDGE_CASE_ROWS]))
    result.collect()
    expected, n_final_tasks = collect_with_task_count(
        result, f"{operator.__name__} before"
    )
    simulate_shuffle_loss(spark)
    recomputed, n_tasks = collect_with_task_count(result, f"{operator.__name__} after")
    assert recomputed == expected and n_tasks > n_final_tasks
