"""Properties of sessions and durations on generated heartbeats (made up for the tests)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import cleaned, heartbeat

from cadence.operators.sessions import coding_sessions, daily_summaries
from cadence.operators.timeline import heartbeat_session_labels, with_durations

# Steps between consecutive heartbeats, with values on both sides of the gap.
STEPS = st.sampled_from([0, 0.4, 30, 299.9, 300, 899.999, 900, 900.001, 3599, 3600, 86000])
ROW = st.tuples(STEPS, st.sampled_from([1, 2]), st.sampled_from(["p", None, "q"]),
                st.sampled_from(["Go", None, "", "go"]))
CASES = st.lists(ROW, min_size=1, max_size=30)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(case):
    t, out = 0.0, []
    for i, (step, user, project, language) in enumerate(case):
        t += step
        out.append(heartbeat(i, t, user=user, project=project, language=language))
    return out


@SETTINGS
@given(CASES)
def test_durations_sum_to_session_length(spark, case):
    h = cleaned(spark, _rows(case))
    labels = heartbeat_session_labels(h)
    per_session = (with_durations(h).join(labels.select("heartbeat_id", "session_start"), "heartbeat_id")
                   .groupBy("user_id", "project_key", "session_start").agg(F.sum("duration").alias("d")))
    sessions = coding_sessions(h).select("user_id", F.col("project").alias("project_key"),
                                         F.col("start_time").alias("session_start"), "duration")
    joined = per_session.join(sessions, ["user_id", "project_key", "session_start"], "full_outer").collect()
    assert joined and all(r.d is not None and r.duration is not None and abs(r.d - r.duration) <= 1
                          for r in joined)


@SETTINGS
@given(CASES)
def test_daily_totals_equal_session_totals(spark, case):
    s = coding_sessions(cleaned(spark, _rows(case)))
    total = s.agg(F.sum("duration")).first()[0]
    assert daily_summaries(s).agg(F.sum("total_duration")).first()[0] == total
    assert s.agg(F.sum("heartbeats")).first()[0] == cleaned(spark, _rows(case)).count()


@SETTINGS
@given(CASES)
def test_filtering_to_a_user_commutes_with_sessions(spark, case):
    h = cleaned(spark, _rows(case))
    before = sorted(map(tuple, coding_sessions(h.where(F.col("user_id") == 1)).collect()))
    after = sorted(map(tuple, coding_sessions(h).where(F.col("user_id") == 1).collect()))
    assert before == after
