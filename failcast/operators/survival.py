"""Share of subjects without an event over time, when some leave the study early."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.operators.ranking import running_sums


def event_free_share(durations: DataFrame, groups: list[str], time: str, event: str) -> DataFrame:
    """The product-limit (Kaplan-Meier) estimate: one row per group and distinct time.

    A row of `durations` is a subject seen until `time`, where its event happened if `event` is 1.  at_risk counts
    those seen at least that long, events those that end it then, and event_free is the product of
    1 - events / at_risk so far.  Subjects are counted per time before any ordering.
    """
    counts = durations.groupBy(*groups, time).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(event) == 1).alias("events"))
    at_risk = F.col("n_all") - F.col("n_upto") + F.col("n")
    steps = running_sums(counts, groups, time, ["n"]).select(*groups, time, "events", at_risk.alias("at_risk"))
    # products are summed as logarithms; once everyone left had an event, the share stays 0
    ended = F.col("events") == F.col("at_risk")
    kept = steps.withColumns({"ended": ended.cast("long"), "kept": F.when(ended, 0.0).otherwise(F.log1p(-F.col("events") / F.col("at_risk")))})
    share = F.when(F.col("ended_upto") > 0, 0.0).otherwise(F.exp("kept_upto"))
    return running_sums(kept, groups, time, ["kept", "ended"]).select(*groups, time, "at_risk", "events", share.alias("event_free"))
