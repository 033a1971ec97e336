"""UTC days do not depend on the session time zone."""

from __future__ import annotations

import pytest
from conftest import compare_with_sql, data_root

from searchlens import queries
from searchlens.functions import dates
from searchlens.plans import reports


def test_parts_of_epoch_seconds_are_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = spark.createDataFrame([(0,), (1709251199,), (-1,)], "timestamp long").select(*dates.epoch_parts()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [(1970, 1, 1, 0, 0, 0), (2024, 2, 29, 23, 59, 59), (1969, 12, 31, 23, 59, 59)]


@pytest.mark.parametrize("name,sql", [
    ("late_events", reports.LATE_EVENTS_SQL),
    ("team_daily_usage", reports.TEAM_DAILY_USAGE_SQL),
    ("candidate_profile_completeness", reports.CANDIDATE_PROFILE_COMPLETENESS_SQL),
])
def test_event_days_are_utc_in_any_session_zone(spark, name, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        root = data_root("sf0.01")
        compare_with_sql(getattr(queries, name)(spark, root), sql, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
