"""Joins between facts, lookups and record tables.

Reducing joins (semi joins against record or lookup tables) run before any
fan-out join. Record tables are broadcast after a size check; semi joins never
repeat a fact row, whatever the other side repeats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcube.functions.ids import join_ids
from loadcube.runtime import checked_broadcast


def attach_lookup(data: DataFrame, lookup: DataFrame, on: str = "id", how: str = "inner", keep_id: bool = False) -> DataFrame:
    """Join facts to their series lookup on ``id``.

    ``how="inner"`` keeps one row per data row and matching lookup row.
    ``how="right"`` also keeps lookup rows without data (null time and values)
    and drops data without a lookup row. The lookup grows with the number of
    series, so it is broadcast only when its size check passes.
    """
    cols = [c for c in data.columns if c != on] + [c for c in lookup.columns if c != on]
    matched = data.join(checked_broadcast(lookup), on, "inner").select(*([on] if keep_id else []), *cols)
    if how == "inner":
        return matched
    if how != "right":
        raise ValueError(f"unsupported join: {how}")
    # Lookup rows without data: the lookup against the distinct series ids of the
    # data, so the facts are reduced map-side and never shuffled whole.
    ids = data.select(on).distinct()
    unmatched = lookup.join(ids, on, "left_anti")
    fill = [F.lit(None).cast(data.schema[c].dataType).alias(c) for c in data.columns if c != on]
    others = unmatched.select(*([on] if keep_id else []), *fill, *[c for c in lookup.columns if c != on])
    return matched.unionByName(others)


def restrict_lookup(lookup: DataFrame, records: Mapping[str, DataFrame]) -> DataFrame:
    """Keep lookup rows whose key in each named column appears in its record table.

    ``records`` maps a lookup column to a one-column frame of allowed ids. Each
    kept lookup row appears once, never multiplied by the record tables.
    """
    out = lookup
    for column, ids in records.items():
        allowed = ids.select(ids.columns[0]).distinct().withColumnRenamed(ids.columns[0], "__allowed")
        out = out.join(checked_broadcast(allowed), F.col(column) == F.col("__allowed"), "left_semi")
    return out


def restrict_data(data: DataFrame, lookup: DataFrame, on: str = "id") -> DataFrame:
    """Keep fact rows whose series id is still in the lookup, once per fact row."""
    ids = lookup.select(on).distinct()
    return data.join(checked_broadcast(ids), on, "left_semi")


def source_ids_for(mapping: DataFrame, targets: DataFrame | Sequence[str]) -> DataFrame:
    """The distinct source ids whose edges reach any of ``targets``."""
    if isinstance(targets, DataFrame):
        t = targets.select(F.col(targets.columns[0]).alias("__t")).distinct()
        hit = mapping.join(checked_broadcast(t), F.col("to_id") == F.col("__t"), "left_semi")
    else:
        hit = mapping.where(F.col("to_id").isin(list(dict.fromkeys(targets))))
    return hit.select("from_id").distinct()


def cross_dimensions(records: Mapping[str, DataFrame], sep: str | None = None, composite: str = "composite_id") -> DataFrame:
    """The product of record tables (each a one-column frame of ids).

    This is a product of dimension records, never of facts.
    With ``sep`` a composite id joins the parts in the given order.
    """
    names = list(records)
    parts = [records[n].select(F.col(records[n].columns[0]).alias(n)).distinct() for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(checked_broadcast(p))
    if sep is not None:
        out = out.withColumn(composite, join_ids(*[F.col(n) for n in names], sep=sep))
    return out


def attach_attributes(df: DataFrame, column: str, records: DataFrame, attributes: Sequence[str], id_column: str = "id") -> DataFrame:
    """Add record attributes to fact rows by a left join on the record id.

    Rows without a matching record get null attributes; record ids are unique
    (checked by the record validator), so no fact row is repeated.
    """
    rec = records.select(F.col(id_column).alias("__rid"), *attributes)
    return df.join(checked_broadcast(rec), F.col(column) == F.col("__rid"), "left").drop("__rid")


def replace_ids_with_names(df: DataFrame, column: str, records: DataFrame, id_column: str = "id", name_column: str = "name") -> DataFrame:
    """Show display names in place of ids as the last step of a result.

    Ids without a record stay as they are. Names are not unique, so the result
    must never be regrouped on them.
    """
    rec = records.select(F.col(id_column).alias("__rid"), F.col(name_column).alias("__name")).dropDuplicates(["__rid"])
    joined = df.join(checked_broadcast(rec), F.col(column) == F.col("__rid"), "left")
    return joined.select(*[F.coalesce("__name", F.col(column)).alias(c) if c == column else F.col(c) for c in df.columns])


def scale_profiles(profiles: DataFrame, factors: DataFrame, on: Sequence[str], profile: str, factor: str, out: str = "value") -> DataFrame:
    """Multiply each profile row by the factor of every matching factor row.

    Products are formed per row before any sum (a sum of products is not a
    product of sums). Null profiles or factors give null products.
    """
    joined = profiles.join(checked_broadcast(factors), list(on), "inner")
    return joined.withColumn(out, F.col(profile) * F.col(factor))


def subset_dataset(
    data: DataFrame,
    lookup: DataFrame,
    records: Mapping[str, DataFrame],
    time_column: str = "timestamp",
    end=None,
) -> tuple[DataFrame, DataFrame]:
    """Cut a consistent slice of a two-table dataset.

    The lookup keeps rows whose keys are in the given record tables (each
    once); the facts keep rows of series still in that lookup, up to ``end``
    (inclusive, an aware datetime) when given. Returns ``(lookup, facts)``.
    """
    from loadcube.operators.filters import filter_time_range

    sliced = restrict_lookup(lookup, records)
    facts = filter_time_range(data, time_column, None, end) if end is not None else data
    return sliced, restrict_data(facts, sliced)
