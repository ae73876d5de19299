"""Values that do not fit their type give a reject or a default and never fail a job."""

from datetime import date, datetime

from pyspark.sql import functions as F

from cadence.operators.accounts import _username_decisions, effective_preferences
from cadence.operators.forecasts import skill_trajectory
from cadence.sources.payloads import _long, parse_time


def test_oversized_numbers_are_null(spark):
    rows = [("1717200000.924",), ("1717200000000000",), ("1e300",), ("123456789012345678901",)]
    got = spark.createDataFrame(rows, "t string").select(parse_time(F.col("t")).alias("time"), _long(F.col("t")).alias("n")).collect()
    assert [r.time for r in got] == [datetime(2024, 6, 1, 0, 0, 0, 924000), None, None, None]
    assert [r.n for r in got] == [None, 1717200000000000, None, None]


def test_text_preferences_fall_back_to_defaults(spark):
    docs = spark.createDataFrame([(1, '{"workingHours":{"start":"nine","end":18}}', None, None, '{"email":"maybe"}')],
                                 "user_id long, dashboard string, goals string, appearance string, notifications string")
    row = effective_preferences(docs).first()
    assert (row.work_start, row.work_end, row.email_notifications) == (9, 18, None)


def test_long_chain_of_username_edits(spark):
    """Each user takes the name that the user before has just given up."""
    n = 5
    users = spark.createDataFrame([(i, f"name{i}") for i in range(n)], "user_id long, username string")
    edits = spark.createDataFrame([(i, i, f"name{i - 1}" if i else "free") for i in range(n)], "seq long, user_id long, new_name string")
    assert {r.seq: r.accepted for r in _username_decisions(edits, users).collect()} == dict.fromkeys(range(n), True)


def test_trajectory_of_a_user_without_coding_time(spark):
    """Single heartbeats in two months count no seconds, so there is no mean to compare a trend with."""
    beats = spark.createDataFrame([(1, datetime(2024, m, 5), 0, "p", "a.py", 10, False) for m in (3, 4)],
                                  "user_id long, ts timestamp, duration long, project string, entity string, lines long, is_write boolean")
    row = skill_trajectory(beats, spark.createDataFrame([(1, 7)], "user_id long, team_id long")).first()
    assert (row.months, row.trend_slope, row.trajectory, row.team_score) == (2, 0.0, "steady", 0.0)
