"""What the pay gap between women and men consists of."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.labels import age_band
from monthwise.operators.membership import MAN, WOMAN

# The fit runs inside a task; ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Smallest employer of each size class, by its paying members in the month.
SIZE_CLASSES = [1, 10, 50, 250]
FACTORS = {"month": "date", "age": "band", "employer_size": "size"}


def size_class(members: Column) -> Column:
    """Number of the size class that an employer with so many members is in."""
    return sum((members >= least).cast("int") for least in SIZE_CLASSES)


def _parts(cells: pd.DataFrame) -> pd.DataFrame:
    """The gap's parts from the number and sum of log wages in every cell."""
    woman, n = cells["woman"].to_numpy(bool), cells["n"].to_numpy(float)
    names = ["part", "value"]
    if woman.all() or not woman.any():
        return pd.DataFrame(columns=names)
    mean = cells["total"].to_numpy() / n
    shares = np.where(woman, n / n[woman].sum(), -n / n[~woman].sum())  # women's share of each cell less men's
    columns, owners = [np.ones(len(cells)), woman.astype(float)], ["", "unexplained"]
    for part, column in FACTORS.items():
        levels = pd.factorize(cells[column], use_na_sentinel=False)[0]
        columns += [(levels == k).astype(float) for k in range(levels.max() + 1)]
        owners += [part] * (levels.max() + 1)
    design = np.stack(columns, axis=1)
    # Cells weigh by their wages.  The levels of a factor add up to the constant; the shortest solution settles that.
    weights = np.sqrt(n)
    fitted = np.linalg.lstsq(design * weights[:, None], (mean - mean.mean()) * weights, rcond=1e-10)[0]
    parts = pd.Series(fitted * (shares @ design)).groupby(np.array(owners)).sum()
    parts["unexplained"] = fitted[1]
    rows = [("total", float(shares @ mean)), *((p, float(parts[p])) for p in (*FACTORS, "unexplained"))]
    return pd.DataFrame(rows, columns=names)


def pay_gap_parts(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The difference of women's and men's mean log wage, split into month, age, employer size and the rest.

    ``rows`` are paying rows with ``date``; rows equal in every column are
    copies.  Log wages are fitted by least squares on being a woman and the
    three factors.  All of these are classes, so the number and sum of the wages
    in each combination are enough for the fit: at most some thousand rows,
    whatever the number of wages, which one task takes.

    Columns: ``part, value``; no rows unless both sexes have wages.
    """
    sizes = rows.groupBy("employer_id", "date").agg(size_class(F.count_distinct("member_id")).alias("size"))
    sexes = members.where(F.col("sex").isin(WOMAN, MAN)).select("member_id", (F.col("sex") == WOMAN).alias("woman"))
    band = F.when(F.col("age").isNotNull(), age_band(F.col("age")))
    # Wages are summed by employer before they meet its size.
    wages = rows.where(F.col("wage") > 0).distinct().join(sexes, "member_id").groupBy(
        "employer_id", "date", band.alias("band"), "woman").agg(F.count("wage").alias("n"), F.sum(F.log("wage")).alias("total"))
    cells = wages.join(sizes, ["employer_id", "date"]).groupBy("date", "band", "size", "woman").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    return cells.groupBy().applyInPandas(_parts, "part string, value double")
