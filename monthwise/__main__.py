"""Command line: run the monthly bundle or one job.

    python -m monthwise bundle --data /data/report --out /data/bundle/2026-12 --as-of 2026-12-15
    python -m monthwise run foreign_share --data /data/report --out /data/out/foreign_share

Under spark-submit the master and resources come from the submit command;
``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from monthwise.plans import economy, extracts, membership, rates, report, web

# Jobs that take (spark, data folder[, as_of]) and return a DataFrame.
JOBS = {
    **{name: getattr(economy, name) for name in (
        "inflation", "wage_index", "purchasing_power", "labour_slack", "working_hours", "visitor_counts",
        "overnight_stays", "unemployment", "office_unemployment_rate", "registered_unemployment_series",
        "yoy_change", "rebase_index", "seasonal_adjust", "member_wage_index", "sector_wage_index",
        "flag_anomalies",
    )},
    **{name: getattr(membership, name) for name in (
        "member_market_share", "foreign_share", "age_distribution", "to_wide", "member_count_adjusted",
        "adjust_reporting_lag", "paying_member_months", "member_headcount", "headcount_by_citizenship",
        "member_fact_enriched", "approx_headcount", "approx_age_distribution", "member_flows",
        "headcount_revisions", "lag_factor_fit", "employer_concentration", "wage_distribution",
        "parse_yyyymm", "age_band", "recode_sex",
    )},
    **{name: getattr(extracts, name) for name in (
        "stat_extract_ingest", "extract_quality", "parse_period", "parse_decimal_comma", "clean_names",
        "month_name_date", "to_long", "private_sector_employment",
    )},
    **{name: getattr(rates, name) for name in (
        "policy_rates", "policy_rates_all_countries", "series_label", "parse_year_month", "strip_code_prefix",
        "format_percent", "dataset_search", "dataset_url",
    )},
    **{name: getattr(web, name) for name in (
        "extract_links", "absolute_links", "first_matching_link", "read_sheet_range", "flatten_cells",
        "assign_months",
    )},
    **{name: getattr(report, name) for name in ("dashboard_table", "chart_series", "long_indicators")},
}


def run_job(spark, name: str, data: str, as_of: dt.date | None = None):
    """The DataFrame of one job, passing as_of when the job takes it."""
    fn = JOBS[name]
    if as_of is not None and "as_of" in inspect.signature(fn).parameters:
        return fn(spark, data, as_of=as_of)
    return fn(spark, data)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="monthwise", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("bundle", help="compute the twelve indicators and store each as a Parquet table")
    b.add_argument("--data", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    r = sub.add_parser("run", help="run one job and store its result as Parquet")
    r.add_argument("job", choices=sorted(JOBS))
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    args = parser.parse_args(argv)

    from monthwise.session import build_session

    spark = build_session(args.master)
    if args.command == "bundle":
        kwargs = {"as_of": args.as_of} if args.as_of else {}
        for row in report.indicator_bundle(spark, args.data, args.out, **kwargs).collect():
            print(f"{row.table_name}\t{row.rows}")
    else:
        run_job(spark, args.job, args.data, args.as_of).write.mode("overwrite").parquet(args.out)
        print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
