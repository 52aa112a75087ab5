"""Reshaping between the pivoted and stacked layouts, and constant dimensions.

The stacked layout (dimension columns, time, ``metric``, ``value``) is the
canonical form. Pivoted inputs are narrowed to the wanted metric columns first
and unpivoted afterwards, so unwanted value columns are never read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """The pivoted value columns of ``df``: every column that is not a key."""
    return [c for c in df.columns if c not in set(keys)]


def select_columns(df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in order, renaming those named in ``rename``."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in columns])


def select_metrics(wide: DataFrame, keys: Sequence[str], metric_ids: Sequence[str]) -> DataFrame:
    """Keep the key columns and the pivoted columns named by ``metric_ids``, in table order."""
    wanted = set(metric_ids)
    return wide.select(*keys, *[c for c in wide.columns if c in wanted and c not in keys])


def stack_metrics(
    wide: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    metric: str = "metric",
    value: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and value column; null values are kept."""
    columns = list(columns) if columns is not None else value_columns(wide, keys)
    return wide.unpivot(list(keys), columns, metric, value)


def pivot_metrics(df: DataFrame, keys: Sequence[str], ids: Sequence[str], metric: str = "metric", value: str = "value") -> DataFrame:
    """Long to wide: one column per id in ``ids`` holding the sum of its values.

    Rows whose metric is not in ``ids`` are left out; a key tuple with only such
    rows yields no output row. The id list is given, so no extra pass over the
    data is needed to find the pivot values.
    """
    # One aggregate over the keys; a pivot would first hold a row for each key and metric.
    values = [F.sum(F.when(F.col(metric) == i, F.col(value))).alias("null" if i is None else str(i)) for i in ids]
    rows = df.where(F.col(metric).isin(list(ids)))
    return rows.groupBy(*keys).agg(*values) if values else rows.select(*keys)


def add_trivial_dimensions(df: DataFrame, dims: Mapping[str, str]) -> DataFrame:
    """Restore each single-record dimension the stored facts omit as a constant column."""
    return df.withColumns({name: F.lit(record) for name, record in dims.items()})


def lookup_to_dataset(lookup: DataFrame, factor: str = "scaling_factor", metric: str | None = None) -> DataFrame:
    """An annual dataset from a lookup column: the factor becomes ``value`` and
    ``model_year`` is copied to an integer ``time_year``.
    """
    out = lookup.select(
        "geography",
        "sector",
        "subsector",
        "model_year",
        F.col("model_year").try_cast("int").alias("time_year"),
        *([F.lit(metric).alias("metric")] if metric else []),
        F.col(factor).alias("value"),
    )
    return out


def split_composite_id(df: DataFrame, column: str, parts: Sequence[str], sep: str = "+") -> DataFrame:
    """Add one column per part of a ``sep``-joined id, as stored (null when absent)."""
    from loadcube.functions.ids import id_part

    return df.withColumns({p: id_part(F.col(column), i + 1, sep) for i, p in enumerate(parts)})


def sort_result(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending by ``columns`` (a range-partitioned global sort); no columns, no sort."""
    return df.orderBy(*columns) if columns else df


def combine_datasets(frames: Mapping[str, DataFrame], exclude: Sequence[str] = (), keep_source: bool = True, source: str = "dataset_id") -> DataFrame:
    """Stack aligned datasets by column name, minus those excluded.

    With ``keep_source`` each row keeps the id of the dataset it came from.
    Columns one dataset lacks are null there.
    """
    out = None
    for dataset_id, frame in frames.items():
        if dataset_id in exclude:
            continue
        part = frame.withColumn(source, F.lit(dataset_id)) if keep_source else frame
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("every dataset is excluded")
    return out


@dataclass(frozen=True)
class DatasetLayout:
    """How a dataset's facts are stored.

    ``keys``: dimension columns of the facts (on the fact rows, or taken from
    the lookup in a two-table dataset); ``pivoted``: one column per metric
    (else ``metric`` and ``value`` columns); ``time_parts``: integer year,
    month, day and hour columns read as a wall clock in ``zone`` (else a
    ``timestamp`` instant column); ``trivial``: single-record dimensions not
    stored with the facts.
    """

    keys: tuple[str, ...]
    pivoted: bool = True
    time_parts: tuple[str, str, str, str] | None = None
    zone: str = "UTC"
    trivial: Mapping[str, str] = field(default_factory=dict)


def load_dataset(data: DataFrame, layout: DatasetLayout, lookup: DataFrame | None = None) -> DataFrame:
    """One-table or two-table, pivoted or stacked facts as canonical stacked rows.

    Output: the dimension keys, ``timestamp``, ``metric`` and ``value`` (nulls
    kept), plus each trivial dimension as a constant column. A two-table
    dataset joins its lookup on ``id`` (one row per matching lookup row) on
    the pivoted rows, before unpivoting.
    """
    from loadcube.functions.time import instant_from_parts
    from loadcube.operators.joins import attach_lookup

    if layout.time_parts is not None:
        y, m, d, h = layout.time_parts
        data = data.withColumn("timestamp", instant_from_parts(F.col(y), F.col(m), F.col(d), F.col(h), layout.zone)).drop(y, m, d, h)
    if lookup is not None:
        data = attach_lookup(data, lookup.select("id", *[k for k in layout.keys if k in lookup.columns]))
    data = data.drop("id") if "id" in data.columns else data
    keys = [*layout.keys, "timestamp"]
    if layout.pivoted:
        data = stack_metrics(data, keys)
    out = data.select(*keys, "metric", "value")
    return add_trivial_dimensions(out, dict(layout.trivial)) if layout.trivial else out
