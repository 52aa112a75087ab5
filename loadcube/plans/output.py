"""Writing job results to the shared folder and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadcube.runtime import run_dir
from loadcube.sources.files import write_parquet


def save_stacked(spark: SparkSession, df: DataFrame, name: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write a result as stacked Parquet in a new folder and return the written table.

    Reading the written table back cuts the lineage, so later actions never
    recompute the job. With ``order_by`` the rows are written range-sorted and
    the returned frame delivers them in that order.
    """
    path = run_dir(spark, name)
    out = df.orderBy(*order_by) if order_by else df
    write_parquet(out, path)
    back = spark.read.parquet(path)
    return back.orderBy(*order_by) if order_by else back
