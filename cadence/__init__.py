"""cadence: coding-activity analytics on Apache Spark.

Editor heartbeats (one ping per file touch) become coding sessions, daily
summaries, leaderboards, dashboards, insights, reports, usage metering and
billing state -- for all users at once, as DataFrame and Structured Streaming
jobs.

Layout:

* ``cadence.sources``   -- reading tables, raw payload parsing, cleaning, sinks
* ``cadence.functions`` -- Column-expression helpers: time ranges, rounding,
  plan limits, text parsing
* ``cadence.operators`` -- DataFrame -> DataFrame analytics, grouped by topic
* ``cadence.plans``     -- runnable jobs over a folder of tables
* ``cadence.streaming`` -- Structured Streaming versions of the ingest,
  sessionization, presence and metering jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
