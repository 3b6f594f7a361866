"""Every job against an independent DuckDB formulation of the same result."""

import os

import pytest

from tests.conftest import assert_matches_sql
from tidemark.plans import (audience, daily_report, fraud, ingest, leaderboards, logins, order_values, orders, replay,
                            visits)
from tidemark.sources import access_log, behavior, typed_events

CASES = {
    "behavior_ingest": (ingest.behavior_ingest, behavior.BEHAVIOR_INGEST_SQL),
    "access_log_ingest": (ingest.access_log_ingest, access_log.ACCESS_LOG_INGEST_SQL),
    "login_events_ingest": (ingest.login_events_ingest, typed_events.LOGIN_EVENTS_INGEST_SQL),
    "order_events_ingest": (ingest.order_events_ingest, typed_events.ORDER_EVENTS_INGEST_SQL),
    "behavior_rejects_summary": (ingest.behavior_rejects_summary,
                                 behavior.BEHAVIOR_REJECTS_SUMMARY_SQL),
    "access_log_rejects_summary": (ingest.access_log_rejects_summary,
                                   access_log.ACCESS_LOG_REJECTS_SUMMARY_SQL),
}
for module in (audience, daily_report, fraud, leaderboards, logins, order_values, orders, replay, visits):
    for name in dir(module):
        if name.endswith("_SQL") and hasattr(module, name[:-4].lower()):
            job = name[:-4].lower()
            CASES[job] = (getattr(module, job), getattr(module, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, job):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        source = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    fn, sql = CASES[job]
    assert_matches_sql(fn(spark, source), source, sql)
