"""Distinct member counts at every level of detail, and between months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.labels import age_band, citizenship_class, recode_sex

#: Takes the place of a class where all its values are counted together.
ALL = "Alls"


def class_breakdowns(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct members per month for every combination of sex, age band and citizenship, and their totals.

    ``rows`` are paying rows with ``date``.  They are collapsed to one row per
    member and month with the age bands it was reported in.  A member has one
    sex and citizenship, so after that no count needs to be distinct: totals
    over these two are sums of the groups', and only ``Alls`` of the bands is
    counted on its own, as somebody may be in two bands of a month.

    Columns: ``date, kyn, aldurshopur, rikisfang, fjoldi``; NULL is unknown.
    """
    months = rows.groupBy("member_id", "date").agg(F.collect_set(age_band(F.col("age"))).alias("bands"))
    classes = members.select("member_id", recode_sex(F.col("sex")).alias("kyn"),
                             citizenship_class(F.col("citizenship")).alias("rikisfang"))
    bands = F.explode(F.array_append("bands", F.lit(ALL))).alias("aldurshopur")
    groups = (months.join(classes, "member_id", "left").select("date", "kyn", "rikisfang", bands)
              .groupBy("date", "kyn", "rikisfang", "aldurshopur").agg(F.count(F.lit(1)).alias("n")))
    for column in ("kyn", "rikisfang"):
        groups = groups.withColumn(column, F.explode(F.array(column, F.lit(ALL))))
    return groups.groupBy("date", "kyn", "aldurshopur", "rikisfang").agg(F.sum("n").alias("fjoldi"))


#: Base-2 logarithm of the entries that a month's sketch keeps: a standard error of 0.8 percent.
SKETCH_SIZE = 14


def month_overlap(rows: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated members that any two months share, and those only in the earlier or later one.

    ``rows`` are paying rows with ``date``.  Each month becomes one theta sketch,
    merged before anything is shuffled; sketches can be intersected and
    subtracted, so no member meets another month's.  Months with fewer members
    than a sketch has entries are counted exactly.  The months of a window are
    few, whatever the number of members, so pairing their sketches is cheap.

    Columns: ``first_month, second_month, shared, gone, added``.
    """
    sketches = rows.groupBy("date").agg(F.theta_sketch_agg("member_id", sketch_size).alias("sketch"))
    first = sketches.select(F.col("date").alias("first_month"), F.col("sketch").alias("a"))
    second = sketches.select(F.col("date").alias("second_month"), F.col("sketch").alias("b"))
    pairs = first.join(second, F.col("first_month") < F.col("second_month"))

    def estimate(sketch):
        return F.theta_sketch_estimate(sketch).cast("double")

    return pairs.select(
        "first_month", "second_month", estimate(F.theta_intersection("a", "b")).alias("shared"),
        estimate(F.theta_difference("a", "b")).alias("gone"), estimate(F.theta_difference("b", "a")).alias("added"))
