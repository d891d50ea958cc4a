"""Union of several DataFrames into one labelled table."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union `dfs` by column name, prepending `label_col` with each DataFrame's key. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
