"""Number-to-text formatting for human-readable reports.

Reports are one row per model and round or per dataset size, so formatting
them with Python's exact float printing in an Arrow-batched UDF costs nothing
and gives the shortest round-tripping decimal text.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Functions travel to the executors with their code, so nothing has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rounded_text(value: float | None, decimals: int) -> str | None:
    """A number rounded half to even: whole without decimals, else without trailing zeros but with one decimal."""
    if pd.isna(value):
        return None
    text = f"{value:.{decimals}f}"
    return repr(float(text)) if decimals else text


def shortest_decimal(values: Column | str) -> Column:
    """The fewest digits that read back as the same double: 93.7, 93.0 or 5e-05."""
    @F.pandas_udf("string")
    def shortest(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda x: None if pd.isna(x) else repr(float(x)))

    return shortest(values)


def mean_pm_std(mean: Column, std: Column, decimals: int) -> Column:
    """'mean ± std' with both rounded to ``decimals`` places; null when one is null."""
    @F.pandas_udf("string")
    def rounded(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda x: rounded_text(x, decimals))

    return F.concat(rounded(mean), F.lit(" ± "), rounded(std))
