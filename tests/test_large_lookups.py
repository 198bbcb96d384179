"""Test jobs on dirty input data, with a low broadcast threshold to force the large-data code paths."""

import re
from pathlib import Path

import pytest

from shelfspark.cli import discover_queries
from tests.helpers import SqlResults, assert_frames_equal

LOW_BROADCAST_THRESHOLD = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(scope="module")
def odd(data_dir) -> SqlResults:
    """Return SQL results for the dataset with extra nulls and duplicates, falling back to the smallest dataset."""
    candidate_dirs = [Path(data_dir).parent / name for name in ("odd", "sf0.001")]
    return SqlResults(next(path for path in candidate_dirs if path.is_dir()))


def get_executed_plans(spark, after_id: int = -1) -> dict[int, str]:
    """Map SQL execution IDs above ``after_id`` to physical plans, or to empty strings if ``after_id`` is negative."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    plans = {}
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > after_id
    ):
        plans[execution.executionId()] = (
            execution.physicalPlanDescription() if after_id >= 0 else ""
        )
    return plans


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("build_sales_fact", 2),
        ("refresh_panel_late_rows", None),
        ("build_report", 0),
    ],
)
def test_query_results_and_movement_scan_count(spark, settings, odd, name, n_scans):
    settings(LOW_BROADCAST_THRESHOLD)
    spark.range(1).count()
    last_execution_id = max(get_executed_plans(spark))
    assert_frames_equal(discover_queries()[name](spark, odd.folder), odd.arrow(name))
    scans = [
        plan
        for plan in get_executed_plans(spark, last_execution_id).values()
        if re.search(r"/movement\.parquet", plan)
    ]
    assert n_scans in (None, len(scans))
