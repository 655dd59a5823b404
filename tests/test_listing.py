"""Tests that runs cap the parallelism of bronze file listing, even in an unconfigured session."""

import pytest

from genestrata.plans import medallion
from genestrata.plans.context import Run
from genestrata.sources.lake import Lake
from genestrata.studies.jobs import BRONZE
from tests.support import collect_rows

LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@pytest.fixture
def listing_tasks(spark, set_conf, monkeypatch) -> list[int]:
    """Record the maximum number of listing tasks allowed for each ``Lake.read`` call."""
    set_conf({LISTING_PARALLELISM: "1"})
    spark.conf.unset(LISTING_PARALLELISM)
    task_limits, original_read = [], Lake.read

    def read_spy(*args):
        task_limits.append(int(spark.conf.get(LISTING_PARALLELISM)))
        return original_read(*args)

    monkeypatch.setattr(Lake, "read", read_spy)
    return task_limits


def test_count_table_rows_caps_listing_parallelism(spark, example_dir, listing_tasks):
    run = Run.temporary(spark, example_dir)
    row_count = medallion.run_task(run, BRONZE)["rows"]
    assert collect_rows(medallion.count_table_rows(run.lake, [BRONZE])) == [
        (BRONZE, "bronze", row_count)
    ]
    assert listing_tasks == [max(spark.sparkContext.defaultParallelism, 16)]
    assert spark.conf.get(LISTING_PARALLELISM, None) is None


def test_failed_run_caps_listing_parallelism_and_restores_conf(
    spark, example_dir, listing_tasks
):
    run = Run.temporary(spark, example_dir)
    run.lake.overwrite(
        BRONZE, spark.range(1).selectExpr("'no study' AS bronze_source_file")
    )
    with pytest.raises(medallion.RunFailedError):
        medallion.run_tasks(run, ["silver_study_genes"])
    assert listing_tasks == [max(spark.sparkContext.defaultParallelism, 16)]
    assert spark.conf.get(LISTING_PARALLELISM, None) is None
