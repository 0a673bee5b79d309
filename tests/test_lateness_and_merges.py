"""Lateness labels and table merges against reference SQL and worked cases."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tickforge.plans import lateness, merges, oracle

JOBS = {
    "late_tick_audit": lateness.late_tick_audit,
    "late_tick_summary": lateness.late_tick_summary,
    "events_late_tick_audit": lateness.events_late_tick_audit,
    "anomaly_insert_if_absent": merges.anomaly_insert_if_absent,
}

# Jobs whose new rows carry a job-set creation time: compared without it.
JOB_TIME = {
    "upsert_guarded": merges.upsert_guarded,
    "upsert_replace": merges.upsert_replace,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_TIME))
def test_merge_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    df = JOB_TIME[name](spark, root).drop("created_at")
    assert_same(df, duck(root), oracle.reference_sql(name))


def test_events_lateness_counts(spark):
    rows = lateness.events_late_tick_audit(spark, data_dir("sf0.01")).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in rows} == {"on_time": 9388, "late": 447, "dropped": 165}
