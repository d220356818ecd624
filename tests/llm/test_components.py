from meterline.llm.components import components


def test_joining_a_chain_takes_few_stages(spark):
    context = spark.sparkContext
    links = spark.createDataFrame([(i + 1, i) for i in range(8)], "a long, b long")
    context.setLocalProperty("spark.jobGroup.id", "chain")
    found = components(links)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("chain")]
    stages = {stage for job in jobs for stage in job.stageIds}
    assert {(r["node"], r["component"]) for r in found.collect()} == {(i, 0) for i in range(1, 9)}
    assert len(stages) < 90
