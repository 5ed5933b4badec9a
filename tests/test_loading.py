"""Loading contribution reports once, whatever the number of runs."""

from __future__ import annotations

import pytest

from monthwise.plans import loading
from monthwise.plans.inputs import Inputs
from monthwise.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_two_loads_leave_the_tables_of_one(spark, data_root, scratch, scale):
    reports = read_table(spark, f"{data_root}/{scale}", "contributions")
    whole = loading.contribution_load(spark, f"{data_root}/{scale}", f"{scratch}/whole").toPandas()
    assert (whole.rows_read == whole.copies + whole.stored + whole.quarantined).all()
    assert whole.rows_read.sum() == reports.count()
    assert whole.stored.sum() + whole.quarantined.sum() == reports.distinct().count()

    early = Inputs(spark, None, {"contributions": reports.where("received_at < '2024-01-01'")})
    loading.contribution_load(spark, early, f"{scratch}/parts")
    loading.contribution_load(spark, f"{data_root}/{scale}", f"{scratch}/parts")
    again = loading.contribution_load(spark, f"{data_root}/{scale}", f"{scratch}/parts").toPandas()
    assert again.stored.sum() + again.quarantined.sum() == 0
    for name in (loading.REPORTS, loading.QUARANTINE):
        assert _rows(loading.loaded_table(spark, f"{scratch}/parts", name)) == _rows(
            loading.loaded_table(spark, f"{scratch}/whole", name)
        )


def test_stopped_load_leaves_no_rows(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    reports = read_table(spark, data, "contributions")
    # A run folder without its completion mark, as a stopped load leaves it.
    reports.limit(10).write.parquet(f"{scratch}/run-20200101T000000000000-stopped/{loading.REPORTS}")
    loaded = loading.contribution_load(spark, data, scratch).toPandas()
    assert loaded.stored.sum() + loaded.quarantined.sum() == reports.distinct().count()
