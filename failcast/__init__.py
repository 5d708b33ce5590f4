"""failcast: predictive-maintenance analytics on Spark.

Turns irregular truck sensor readouts (cumulative counters and histogram
families) and static specifications into one feature row per vehicle,
profiles the raw tables, trains and tunes rare-event classifiers, picks an
alert threshold by cost, scores tables and streams of requests, and explains
false alarms and missed failures.  Every job is a DataFrame plan; only
results whose size is bounded by the schema, a grid or a model reach the
Spark driver.
"""

from failcast.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
