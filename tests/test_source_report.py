"""The report on source tables holds a share of the rows in each task."""

from starload.sources.extracts import validation_report
from starload.sources.schemas import SOURCE_TABLES


def test_rows_are_dealt_out_before_copies_are_merged(spark, data_dir):
    report = validation_report(spark, f"{data_dir}/sf0.001")
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == len(SOURCE_TABLES)
    assert report.where("distinct_rows > rows_read or rows_read = 0").count() == 0
