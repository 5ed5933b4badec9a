"""Where the members of employers went."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.periods import parse_yyyymm, period_text_bounds

#: Stands for people whom a payment could not be matched to.
UNKNOWN_MEMBER = 34359738368


def successors(contributions: DataFrame, as_of: dt.date, end: dt.date) -> DataFrame:
    """Employers to which the members of employers without further reports moved.

    An employer's reports end if it has none from some month up to ``end``; its
    leavers are the members of its last report.  One moved to every employer
    that reported them for the month after it, but not for the same month.
    Reports received by the end of as_of count, whatever their status; unknown
    members never do.

    The fact is first collapsed to the months of each employer and member, which
    both sides start from.  Leavers then meet arrivals on member and month, a
    key without large groups once unknown members are left out.

    Columns: ``employer_id, successor_id, first_missing, members, moved, share``.
    """
    received = contributions.where(
        (F.col("received_at") < F.lit(as_of + dt.timedelta(days=1))) & period_text_bounds(None, end)
    )
    reported = received.select("employer_id", "member_id", parse_yyyymm(F.col("period")).alias("date")).where(
        F.col("date") <= F.lit(end))
    stays = reported.groupBy("employer_id", "member_id").agg(F.collect_set("date").alias("months"))
    known = stays.where(F.col("member_id") != UNKNOWN_MEMBER)
    ended = stays.groupBy("employer_id").agg(F.max(F.array_max("months")).alias("last")).where(F.col("last") < F.lit(end))
    leavers = known.join(ended, "employer_id").where(F.array_contains("months", F.col("last"))).select(
        "employer_id", "member_id", F.add_months("last", 1).alias("month"))
    arrivals = known.select(
        F.col("employer_id").alias("successor_id"), "member_id",
        F.explode(F.filter("months", lambda m: ~F.array_contains("months", F.add_months(m, -1)))).alias("month"))
    moved = leavers.join(arrivals, ["member_id", "month"]).groupBy("employer_id", "successor_id").agg(F.count("member_id").alias("moved"))
    sizes = leavers.groupBy("employer_id", F.col("month").alias("first_missing")).agg(F.count("member_id").alias("members"))
    return moved.join(sizes, "employer_id").select(
        "employer_id", "successor_id", "first_missing", "members", "moved", (F.col("moved") / F.col("members")).alias("share"))
