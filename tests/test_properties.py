"""Results do not depend on the order or partitioning of the input rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from monthwise.plans import economy, extracts, membership, web
from monthwise.plans.inputs import Inputs
from tests.compare import diff

TABLES = ["contributions", "members", "lag_factors", "wage_indices", "extract_files", "extract_lines",
          "web_pages", "workbook_cells"]

JOBS = {
    "foreign_share": membership.foreign_share,
    "member_market_share": membership.member_market_share,
    "member_flows": membership.member_flows,
    "employer_concentration": membership.employer_concentration,
    "stat_extract_ingest": extracts.stat_extract_ingest,
    "inflation": economy.inflation,
    "seasonal_adjust": economy.seasonal_adjust,
    "flatten_cells": web.flatten_cells,
}


@pytest.fixture(scope="module")
def reshuffled(spark, data_root):
    data = f"{data_root}/sf0.001"
    tables = {
        t: spark.read.parquet(f"{data}/{t}.parquet").orderBy(F.rand(seed=11)).repartition(7)
        for t in TABLES
    }
    return data, Inputs(spark, data, tables)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_after_reshuffling(spark, reshuffled, name):
    data, shuffled = reshuffled
    job = JOBS[name]
    assert diff(job(spark, shuffled).toPandas(), job(spark, data).toPandas()) is None


@pytest.mark.parametrize("job", [economy.rebase_index, economy.purchasing_power, economy.member_wage_index,
                                 economy.sector_wage_index])
def test_rebased_series_start_at_100(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.01").toPandas()
    key = "group_id" if "group_id" in df.columns else "file_id"
    keys = [key] + (["name"] if "name" in df.columns and key == "file_id" else [])
    for _, series in df.sort_values("date").groupby(keys):
        first = series["value"].iloc[0]
        assert first != first or abs(first - 100.0) < 1e-9


def test_shares_lie_between_zero_and_one(spark, data_root):
    shares = membership.foreign_share(spark, f"{data_root}/sf0.01").where("hlutfall IS NOT NULL")
    assert shares.where("hlutfall < 0 OR hlutfall > 1").count() == 0
    assert shares.count() > 0
