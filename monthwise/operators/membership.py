"""Distinct member counts over the contribution fact.

The fact has one row per contribution report line: a member can have several
rows in a month (several employers, resubmitted copies), and one placeholder
member id holds about a tenth of all rows.  Every count here is an exact
distinct count of members, so the plans first collapse the fact to distinct
``(member_id, month[, class])`` keys.  That collapse runs as a map-side
partial aggregate, which shrinks the hot placeholder key to one row per month
and partition before anything is shuffled; only the collapsed rows meet the
member dimension in the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.labels import (
    FOREIGN_CLASS,
    HOME_CLASS,
    age_band,
    citizenship_class,
    recode_sex,
)
from monthwise.functions.periods import days_since, parse_yyyymm, period_text_bounds

# Contribution status codes that count as paying.
PAYING_STATUSES = ("A", ".")
# Stored sex codes of women and men.
WOMAN, MAN = "Kona", "Karl"


def paying_rows(
    contributions: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Paying contribution rows with a valid month, optionally inside ``[start, end]``.

    Adds ``date`` (the month of ``period``).  The status test and the implied
    bounds on the raw period text are plain predicates that reach the Parquet
    scan.
    """
    c = contributions.where(F.col("status").isin(*PAYING_STATUSES))
    bounds = period_text_bounds(start, end)
    if bounds is not None:
        c = c.where(bounds)
    c = c.withColumn("date", parse_yyyymm(F.col("period"))).where(F.col("date").isNotNull())
    if start is not None:
        c = c.where(F.col("date") >= F.lit(start))
    if end is not None:
        c = c.where(F.col("date") <= F.lit(end))
    return c


def member_months(
    contributions: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Distinct paying member-months: ``member_id, date, rows, first_received``."""
    return (
        paying_rows(contributions, start, end)
        .groupBy("member_id", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received"))
    )


def with_member_attributes(keys: DataFrame, members: DataFrame, *attrs: str) -> DataFrame:
    """Left join of collapsed member keys to member attributes; absent members get NULLs."""
    return keys.join(members.select("member_id", *attrs), "member_id", "left")


def headcount(
    contributions: DataFrame,
    members: DataFrame,
    attr: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Distinct paying members per month and stored member attribute.

    A NULL attribute and members absent from the dimension form one NULL
    group.  Columns: ``date, <attr>, members``.
    """
    mm = member_months(contributions, start, end).select("member_id", "date")
    return (
        with_member_attributes(mm, members, attr)
        .groupBy("date", attr)
        .agg(F.count(F.lit(1)).alias("members"))
    )


def monthly_headcount(
    contributions: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Distinct paying members per month: ``date, members``."""
    return (
        member_months(contributions, start, end)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def adjust_reporting_lag(
    counts: DataFrame,
    lag_factors: DataFrame,
    as_of: dt.date | Column,
    count_col: str = "members",
    out_col: str = "adjusted",
) -> DataFrame:
    """Scales a monthly count up by the reporting-lag factor for the month's age.

    The age is the number of days from the first of the month to as_of; a day
    without a factor means 1.  The result is not rounded.  ``counts`` is
    already aggregated to months, so this join is between two small tables.
    Adds ``days_since``, ``multiplier`` and ``out_col``.
    """
    lf = lag_factors.select(
        F.col("days_since").alias("_lag_days"), F.col("multiplier").alias("_lag_mult")
    )
    c = counts.withColumn("days_since", days_since(F.col("date"), as_of))
    joined = c.join(lf, c["days_since"] == lf["_lag_days"], "left")
    mult = F.coalesce(F.col("_lag_mult"), F.lit(1.0))
    return joined.withColumn("multiplier", mult).withColumn(
        out_col, F.col(count_col) * F.col("multiplier")
    ).select(*counts.columns, "days_since", "multiplier", out_col)


def member_count_adjusted(
    contributions: DataFrame,
    members: DataFrame,
    lag_factors: DataFrame,
    as_of: dt.date,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Lag-adjusted paying members per settled month and stored sex.

    Columns: ``date, sex, kyn, fjoldi``; ``kyn`` is the two-way label.
    """
    counts = headcount(contributions, members, "sex", start, end)
    adj = adjust_reporting_lag(counts, lag_factors, as_of, "members", "fjoldi")
    return adj.select("date", "sex", recode_sex(F.col("sex")).alias("kyn"), "fjoldi")


def citizenship_shares(member_class_months: DataFrame) -> DataFrame:
    """Foreign and home member counts per month and the foreign share.

    Input: distinct ``(member_id, date)`` rows with a ``citizenship`` column,
    so a conditional row count is a distinct member count.
    Members without a known citizenship are left out of both counts.  A class
    absent in a month is NULL, and so is the share then.
    """
    cls = citizenship_class(F.col("citizenship"))
    counts = (
        member_class_months.select("member_id", "date", cls.alias("cls"))
        .where(F.col("cls").isNotNull())
        .groupBy("date")
        .agg(
            F.count_if(F.col("cls") == FOREIGN_CLASS).alias("e"),
            F.count_if(F.col("cls") == HOME_CLASS).alias("i"),
        )
    )
    erlent = F.nullif(F.col("e"), F.lit(0)).cast("bigint")
    islenskt = F.nullif(F.col("i"), F.lit(0)).cast("bigint")
    return counts.select(
        "date",
        erlent.alias("erlent"),
        islenskt.alias("islenskt"),
        F.try_divide(erlent, erlent + islenskt).cast("double").alias("hlutfall"),
    )


def age_band_counts(rows: DataFrame) -> DataFrame:
    """Distinct members per month and age band of the row: ``date, aldurshopur, fjoldi``.

    Age is per row, so one member can count in two bands of a month.
    """
    return (
        rows.select("member_id", "date", age_band(F.col("age")).alias("aldurshopur"))
        .groupBy("date", "aldurshopur")
        .agg(F.count_distinct("member_id").alias("fjoldi"))
    )


def approx_band_counts(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per month and age band.

    Sketches merge map-side, so no member id is shuffled.
    """
    return (
        rows.select("member_id", "date", age_band(F.col("age")).alias("aldurshopur"))
        .groupBy("date", "aldurshopur")
        .agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("estimate"))
    )


def fitted_lag_factors(member_months_df: DataFrame, as_of: dt.date, horizon_days: int = 730,
                       max_days: int = 450) -> DataFrame:
    """Reporting-lag multipliers estimated from when member-months were first reported.

    Only months that started at least ``horizon_days`` before as_of count
    (their reports are taken as complete).  A member-month's delay is the
    days from the month's start to its first report.  For age ``d`` the
    multiplier is all member-months of those months over the ones reported
    within ``d`` days: the factor that scales a month seen at age ``d`` up to
    its final count.  The delay histogram (later delays in one last bucket)
    is aggregated before the running sums, so the final window sees at most
    ``max_days + 2`` rows.

    Columns: ``days_since, known, members, months, multiplier``.
    """
    cutoff = as_of - dt.timedelta(days=horizon_days)
    mm = member_months_df.where(F.col("date") <= F.lit(cutoff))
    delay = F.greatest(F.lit(0), F.datediff(F.to_date("first_received"), F.col("date")))
    per_month = mm.select("date", F.least(delay, F.lit(max_days + 1)).alias("delay")).groupBy("date", "delay").agg(
        F.count(F.lit(1)).alias("n")
    )
    earliest = F.row_number().over(Window.partitionBy("date").orderBy("delay")) == 1  # once for every month
    hist = per_month.withColumn("earliest", earliest.cast("int")).groupBy("delay").agg(
        F.sum("n").alias("n"), F.sum("earliest").alias("months")
    )
    days = member_months_df.sparkSession.range(0, max_days + 2).select(F.col("id").cast("int").alias("days_since"))
    per_day = days.join(hist, days["days_since"] == hist["delay"], "left").select(
        "days_since", F.coalesce(F.col("n"), F.lit(0)).alias("n"), F.coalesce(F.col("months"), F.lit(0)).alias("months")
    )
    ordered = Window.orderBy("days_since")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = per_day.select(
        "days_since", F.sum("n").over(running).alias("known"), F.sum("n").over(whole).alias("members"),
        F.sum("months").over(whole).alias("months"),
    ).where(F.col("days_since") <= max_days)
    return known.select(
        "days_since",
        "known",
        "members",
        F.col("months").cast("int").alias("months"),
        F.try_divide(F.col("members").cast("double"), F.col("known")).alias("multiplier"),
    )


def member_flows(member_months_df: DataFrame) -> DataFrame:
    """Paying members per month split into continuing, new, returning; and leavers.

    Input: distinct ``(member_id, date)``.  A member-month is *continuing*
    when the member also paid the month before, *new* when it is the
    member's first paying month, and *returning* otherwise.  A member who
    paid in a month but not in the next one *left* in that next month.  The
    per-member windows see one row per paying month, so even the busiest
    member id is a short partition.

    Columns: ``date, members, continuing, new, returning, left``.
    """
    w = Window.partitionBy("member_id").orderBy("date")
    mm = member_months_df.select("member_id", "date").select(
        "member_id",
        "date",
        F.lag("date").over(w).alias("prev"),
        F.lead("date").over(w).alias("next"),
    )
    status = (
        F.when(F.col("prev").isNull(), F.lit("new"))
        .when(F.col("prev") == F.add_months(F.col("date"), -1), F.lit("continuing"))
        .otherwise(F.lit("returning"))
    )
    present = mm.select("date", status.alias("flow"))
    gone = mm.where(F.col("next").isNull() | (F.col("next") != F.add_months(F.col("date"), 1))).select(
        F.add_months(F.col("date"), 1).alias("date"), F.lit("left").alias("flow")
    )
    flows = present.unionByName(gone).groupBy("date").agg(
        F.count_if(F.col("flow") != "left").alias("members"),
        F.count_if(F.col("flow") == "continuing").alias("continuing"),
        F.count_if(F.col("flow") == "new").alias("new"),
        F.count_if(F.col("flow") == "returning").alias("returning"),
        F.count_if(F.col("flow") == "left").alias("left"),
    )
    return flows


def employer_concentration(rows: DataFrame, top: int = 10, buckets: int | None = None) -> DataFrame:
    """The ``top`` employers per month by distinct paying members, and their share.

    Input: paying rows with ``member_id, employer_id, date``.  The distinct
    ``(month, employer, member)`` keys are combined map-side, so a heavy
    employer is spread by member id before anything is shuffled.  Ranking is
    two-phase so no month's employers meet in one task: employers are hashed
    into ``buckets``, each ``(month, bucket)`` keeps its own top ``top``, and
    the month's final ranking sees at most ``buckets * top`` candidates.  That
    is exact: an employer in a month's top ``top`` is also in its bucket's.
    ``share`` is the employer's members over the month's distinct paying
    members (a member with two employers counts for both, so shares can add
    up to more than 1).  Ties rank the smaller employer id first.

    Columns: ``date, rank, employer_id, members, share``.
    """
    n = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select("date", "employer_id", "member_id").distinct()
    per_employer = keys.groupBy("date", "employer_id").agg(F.count(F.lit(1)).alias("members"))
    per_month = rows.select("date", "member_id").distinct().groupBy("date").agg(
        F.count(F.lit(1)).alias("month_members")
    )
    order = [F.col("members").desc(), F.col("employer_id").asc()]
    bucket = F.pmod(F.xxhash64("employer_id"), F.lit(n))
    local = (
        per_employer.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(Window.partitionBy("date", "_bucket").orderBy(*order)))
        .where(F.col("_local") <= top)
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*order))).where(
        F.col("rank") <= top
    )
    return ranked.join(per_month, "date").select(
        "date",
        F.col("rank").cast("int").alias("rank"),
        "employer_id",
        "members",
        (F.col("members") / F.col("month_members")).alias("share"),
    )


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def headcount_revisions(member_months_df: DataFrame, as_of: dt.date, horizon_months: int = 24) -> DataFrame:
    """How each month's distinct paying headcount grew as its reports arrived.

    A member-month becomes known in the month its first report arrived.  For
    each month and each of the following ``horizon_months`` month-ends that
    have come by as_of, ``known`` counts the member-months reported by then and
    ``members`` all that were reported by as_of; ``share_known`` is their ratio.  The
    month grid comes from exploding a sequence per month, and the running
    sum is a window per month over at most ``horizon_months + 1`` rows.

    Columns: ``date, months_after, known, members, share_known``.
    """
    lagged = member_months_df.where(F.to_date("first_received") <= F.lit(as_of)).select(
        "date",
        F.least(
            F.greatest(_month_index(F.col("first_received")) - _month_index(F.col("date")), F.lit(0)),
            F.lit(horizon_months + 1),
        ).alias("k"),
    )
    counts = lagged.groupBy("date", "k").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("date").agg(F.sum("n").alias("members"))
    grid = totals.select("date", "members", F.explode(F.sequence(F.lit(0), F.lit(horizon_months))).alias("k"))
    grid = grid.where(F.last_day(F.add_months(F.col("date"), F.col("k"))) <= F.lit(as_of))
    joined = grid.join(counts, ["date", "k"], "left")
    running = Window.partitionBy("date").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running)
    return joined.select(
        "date",
        F.col("k").cast("int").alias("months_after"),
        known.alias("known"),
        "members",
    ).withColumn("share_known", F.col("known") / F.col("members"))


# Deciles reported by :func:`wage_deciles`.
DECILES = [round(0.1 * k, 1) for k in range(1, 10)]


def wage_deciles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles of reported wages per month and age band, over report lines.

    Each paying report line with a wage counts once: several employers give
    several lines, and a resubmitted copy counts again.  Lines without an age,
    most of them payments not matched to a person, have a row of their own per
    month, with a NULL band.  ``percentile_approx`` keeps a mergeable sketch per group,
    combined map-side, so no group's values are gathered in one task; each
    decile's rank is within ``lines / accuracy`` of the exact one.

    Columns: ``date, aldurshopur, lines, d1 .. d9``.
    """
    band = F.when(F.col("age").isNotNull(), age_band(F.col("age")))
    d = rows.where(F.col("wage").isNotNull()).select("date", band.alias("aldurshopur"), "wage")
    agg = d.groupBy("date", "aldurshopur").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("wage", DECILES, accuracy).alias("q"),
    )
    return agg.select("date", "aldurshopur", "lines", *[F.col("q")[i].alias(f"d{i + 1}") for i in range(9)])


def report_gaps(contributions: DataFrame, as_of: dt.date, end: dt.date) -> DataFrame:
    """Runs of months up to ``end`` without a report from an employer that had reported before.

    Any report received by the end of as_of counts, whatever its status.
    ``members`` are the distinct members of the employer's last report before
    the gap; ``open`` gaps have no later report.  The window of an employer
    holds one row per reported month.

    Columns: ``employer_id, first_missing, last_missing, months, open, members``.
    """
    received = contributions.where(
        (F.col("received_at") < F.lit(as_of + dt.timedelta(days=1))) & period_text_bounds(None, end)
    )
    reported = (
        received.select("employer_id", "member_id", parse_yyyymm(F.col("period")).alias("date"))
        .where(F.col("date") <= F.lit(end))
        .groupBy("employer_id", "date")
        .agg(F.count_distinct("member_id").alias("members"))
    )
    after = F.lead("date").over(Window.partitionBy("employer_id").orderBy("date"))
    gaps = reported.withColumn("next", after).select(
        "employer_id",
        F.add_months("date", 1).alias("first_missing"),
        F.add_months(F.coalesce("next", F.add_months(F.lit(end), 1)), -1).alias("last_missing"),
        F.col("next").isNull().alias("open"),
        "members",
    ).where(F.col("first_missing") <= F.col("last_missing"))
    months = _month_index(F.col("last_missing")) - _month_index(F.col("first_missing")) + 1
    return gaps.select(
        "employer_id", "first_missing", "last_missing", months.cast("int").alias("months"), "open", "members"
    )


def gender_pay(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Women's mean wage over men's per month, overall and within employer and age band.

    Input: paying rows with ``date``; rows equal in every column are copies
    and count once.  Only members stored as a woman or a man count, so
    payments not matched to a person leave with the join.  Wages are summed
    per month, employer and age band (no age is a band of its own) before
    months are formed.  ``matched_ratio`` sets women's wages against the mean
    wage of the men in the same cell.

    Columns: ``date, women, men, ratio, matched_women, matched_ratio``.
    """
    sexes = members.where(F.col("sex").isin(WOMAN, MAN)).select("member_id", (F.col("sex") == WOMAN).alias("woman"))
    band = F.when(F.col("age").isNotNull(), age_band(F.col("age")))
    wages = rows.where(F.col("wage") > 0).distinct().join(sexes, "member_id")
    woman, wage = F.col("woman"), F.col("wage")
    cells = wages.groupBy("date", "employer_id", band.alias("band")).agg(
        F.count_if(woman).alias("w"), F.count_if(~woman).alias("m"),
        F.sum(F.when(woman, wage)).alias("w_sum"), F.sum(F.when(~woman, wage)).alias("m_sum"),
    )
    matched = (F.col("w") > 0) & (F.col("m") > 0)
    months = cells.groupBy("date").agg(
        F.sum("w").alias("women"), F.sum("m").alias("men"), F.sum("w_sum").alias("w_sum"), F.sum("m_sum").alias("m_sum"),
        F.sum(F.when(matched, F.col("w")).otherwise(0)).alias("matched_women"),
        F.sum(F.when(matched, F.col("w_sum"))).alias("matched_sum"),
        F.sum(F.when(matched, F.col("w") * F.col("m_sum") / F.col("m"))).alias("expected_sum"),
    )
    return months.select(
        "date", "women", "men",
        F.try_divide(F.try_divide("w_sum", "women"), F.try_divide("m_sum", "men")).alias("ratio"),
        "matched_women",
        F.try_divide("matched_sum", "expected_sum").alias("matched_ratio"),
    )
