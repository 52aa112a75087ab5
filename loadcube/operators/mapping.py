"""Dimension mapping: moving facts from a dataset's records onto other records.

Every mapping type shares one kernel. Facts join the mapping edges on
``dimension = from_id``; the dimension takes ``to_id``; ``value`` is multiplied
by ``from_fraction`` (a null fraction means 1); then the caller sums by its
keys. Mapping types differ only in what the validator accepts, and fractions
are never normalised. Mappings are small record-level tables, so they are
broadcast after a size check and the fact side is never shuffled by the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcube.functions.units import kwh_per_unit
from loadcube.runtime import checked_broadcast


def edges(mapping: DataFrame, drop_null_targets: bool = True) -> DataFrame:
    """Normalise stored edges to ``(from_id, to_id, from_fraction)`` with null fractions as 1.

    A null ``to_id`` removes its source record, so such edges are dropped here
    and the rows they would carry vanish in the join.
    """
    out = mapping.select(
        "from_id", "to_id", F.coalesce(F.col("from_fraction"), F.lit(1.0)).alias("from_fraction")
    )
    return out.where(F.col("to_id").isNotNull()) if drop_null_targets else out


def map_dimension(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    value: str | Sequence[str] | None = "value",
) -> DataFrame:
    """Replace ``column`` by the targets of its mapping edges, scaling ``value``.

    One row per input row and matching edge (repeated edges count each time);
    rows without an edge, or whose only edges have a null target, vanish. Pass
    ``value=None`` to rename without scaling (one-to-one and rate copies).
    """
    e = edges(mapping).select(
        F.col("from_id").alias("__from"), F.col("to_id").alias("__to"), F.col("from_fraction").alias("__w")
    )
    joined = df.join(checked_broadcast(e), F.col(column) == F.col("__from"), "inner")
    scaled = [] if value is None else ([value] if isinstance(value, str) else list(value))
    cols = []
    for c in df.columns:
        if c == column:
            cols.append(F.col("__to").alias(c))
        elif c in scaled:
            cols.append((F.col(c) * F.col("__w")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def aggregate(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Sum ``value`` per key tuple; nulls are ignored and an all-null group stays null.

    Spark combines partial sums map-side, so a hot key (one county holding a
    large share of rows) is reduced before the shuffle.
    """
    return df.groupBy(*keys).agg(F.sum(value).alias(value))


def map_and_sum(df: DataFrame, mappings: Sequence[tuple[str, DataFrame]], keys: Sequence[str], value: str = "value") -> DataFrame:
    """Apply several mappings (chained broadcast joins), then one final aggregate."""
    for column, mapping in mappings:
        df = map_dimension(df, column, mapping, value)
    return aggregate(df, keys, value)


def compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Collapse two hops into one mapping from the first source to the last target.

    ``from_fraction`` is the sum over linking edge pairs of ``f1 x f2``; repeated
    edges count each time. Mapping data with the result equals mapping it
    through both hops.
    """
    a = edges(first).select(F.col("from_id"), F.col("to_id").alias("__mid"), F.col("from_fraction").alias("__f1"))
    b = edges(second).select(F.col("from_id").alias("__mid"), F.col("to_id"), F.col("from_fraction").alias("__f2"))
    return (
        a.join(checked_broadcast(b), "__mid", "inner")
        .groupBy("from_id", "to_id")
        .agg(F.sum(F.col("__f1") * F.col("__f2")).alias("from_fraction"))
    )


def with_unit_conversion(mapping: DataFrame, source_units: DataFrame, target_units: DataFrame) -> DataFrame:
    """Fold unit conversion into a metric mapping's weights.

    ``source_units`` and ``target_units`` hold ``(id, unit)`` records. Each edge's
    fraction is multiplied by kWh-per-unit of its source over that of its
    target, so converting costs nothing extra on the fact side and always
    happens before any sum.
    """
    su = source_units.select(F.col("id").alias("__sid"), F.col("unit").alias("__su"))
    tu = target_units.select(F.col("id").alias("__tid"), F.col("unit").alias("__tu"))
    e = edges(mapping)
    return (
        e.join(su, F.col("from_id") == F.col("__sid"), "left")
        .join(tu, F.col("to_id") == F.col("__tid"), "left")
        .select(
            "from_id",
            "to_id",
            (F.col("from_fraction") * kwh_per_unit(F.col("__su")) / kwh_per_unit(F.col("__tu"))).alias("from_fraction"),
        )
    )


def convert_units(df: DataFrame, metric: str, source_units: DataFrame, target_units: DataFrame, mapping: DataFrame, value: str = "value") -> DataFrame:
    """Map ``metric`` and rescale ``value`` from each source unit to its target unit."""
    return map_dimension(df, metric, with_unit_conversion(mapping, source_units, target_units), value)


def subset_edges(matrix: DataFrame, selectors: Sequence[str], id_column: str = "id", subset: str | None = None) -> DataFrame:
    """Turn an ``x`` membership matrix into ``(id, selector)`` edges.

    A cell is a member when it equals ``x`` after trimming, in any case; null,
    empty and other values give no edge. A record may be in several selectors
    or in none.
    """
    long = matrix.unpivot([id_column], list(selectors), "selector", "__cell")
    member = F.lower(F.trim(F.col("__cell"))) == "x"
    out = long.where(F.coalesce(member, F.lit(False))).select(F.col(id_column).alias("id"), "selector")
    if subset is not None:
        out = out.select(F.lit(subset).alias("subset"), "id", "selector")
    return out


def subset_mapping(matrix: DataFrame, selectors: Sequence[str], id_column: str = "id") -> DataFrame:
    """Subset membership as a mapping ``(from_id = record, to_id = selector, from_fraction = 1)``."""
    return subset_edges(matrix, selectors, id_column).select(
        F.col("id").alias("from_id"), F.col("selector").alias("to_id"), F.lit(1.0).alias("from_fraction")
    )


def map_to_subsets(df: DataFrame, column: str, matrix: DataFrame, selectors: Sequence[str], keys: Sequence[str], value: str = "value") -> DataFrame:
    """Totals per selector: a row counts in every selector it belongs to, so
    selector totals need not add up to the overall total."""
    return map_and_sum(df, [(column, subset_mapping(matrix, selectors))], keys, value)


def filter_by_subset(df: DataFrame, column: str, matrix: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` record is in any chosen selector, each row once."""
    members = subset_edges(matrix, selectors).select(F.col("id").alias("__member")).distinct()
    return df.join(checked_broadcast(members), F.col(column) == F.col("__member"), "left_semi")


def interpolation_weights(model_years: DataFrame, id_column: str = "to_id") -> DataFrame:
    """Linear-interpolation edges from every calendar year onto its bracketing model years.

    ``model_years`` holds the model years as string ids. A year equal to a model
    year gets one edge of weight 1; a year strictly between neighbours ``a < b``
    gets ``(b - y)/(b - a)`` to ``a`` and ``(y - a)/(b - a)`` to ``b``. Zero
    weights and years outside the range give no edge. Model years are a short
    record list, so the neighbour pairs come from one small sorted window.
    """
    from pyspark.sql import Window

    years = model_years.select(F.col(id_column).cast("int").alias("a")).where(F.col("a").isNotNull()).distinct()
    w = Window.orderBy("a")
    pairs = years.select("a", F.lead("a").over(w).alias("b"))
    last = pairs.where(F.col("b").isNull()).select(
        F.col("a").cast("string").alias("from_id"), F.col("a").cast("string").alias("to_id"), F.lit(1.0).alias("from_fraction")
    )
    spans = pairs.where(F.col("b").isNotNull()).select("a", "b", F.explode(F.sequence("a", F.col("b") - 1)).alias("y"))
    span = (F.col("b") - F.col("a")).cast("double")
    lower = spans.select(
        F.col("y").cast("string").alias("from_id"),
        F.col("a").cast("string").alias("to_id"),
        ((F.col("b") - F.col("y")) / span).alias("from_fraction"),
    )
    upper = spans.select(
        F.col("y").cast("string").alias("from_id"),
        F.col("b").cast("string").alias("to_id"),
        ((F.col("y") - F.col("a")) / span).alias("from_fraction"),
    )
    return lower.unionByName(upper).unionByName(last).where(F.col("from_fraction") != 0)



# How each declared mapping type moves values: scaled by the edge fraction, or
# renamed with values unchanged.
MAPPING_TYPES = {
    "one_to_one": "rename",
    "many_to_one_aggregation": "scale",
    "one_to_one_explicit_multipliers": "scale",
    "one_to_many_explicit_multipliers": "scale",
    "many_to_many_explicit_multipliers": "scale",
    "many_to_one_assignment": "scale",
}


def map_records(df: DataFrame, column: str, mapping: DataFrame, mapping_type: str = "many_to_one_aggregation", value: str = "value") -> DataFrame:
    """Apply a mapping of a declared type through the shared kernel.

    A one-to-one mapping renames records and leaves values unchanged; every
    other type scales values by their edge fractions (null means 1). Edges
    with an empty target remove their records, so a mapping can also select.
    The caller sums by its keys afterwards; the validator checks that the
    edges fit the declared type.
    """
    if mapping_type not in MAPPING_TYPES:
        raise ValueError(f"unknown mapping type: {mapping_type}")
    return map_dimension(df, column, mapping, None if MAPPING_TYPES[mapping_type] == "rename" else value)


def interpolate_years(df: DataFrame, column: str, model_years: DataFrame, keys: Sequence[str], value: str = "value", id_column: str = "to_id") -> DataFrame:
    """Values of every calendar year between model years, linearly interpolated.

    ``df`` holds values keyed by model year (string ids in ``column``); the
    interpolation weights read backwards (model year to calendar year) spread
    each model year's value onto the years it brackets, and the sum per
    calendar year is the interpolated value. Years outside the range give no
    row; a key lacking a model year counts as 0 there.
    """
    weights = interpolation_weights(model_years, id_column).select(
        F.col("to_id").alias("from_id"), F.col("from_id").alias("to_id"), "from_fraction"
    )
    return map_and_sum(df, [(column, weights)], keys, value)


def merged_edges(mapping: DataFrame) -> DataFrame:
    """One edge per (source, target), fractions summed (null means 1).

    Mapping with merged edges gives the same totals as the stored edges, and
    each source row yields exactly one row per target.
    """
    return edges(mapping).groupBy("from_id", "to_id").agg(F.sum("from_fraction").alias("from_fraction"))


def sum_then_fan_out(df: DataFrame, keys: Sequence[str], column: str, mapping: DataFrame, value: str = "value") -> DataFrame:
    """Sum at ``keys`` (which include ``column``), then fan ``column`` out through ``mapping``.

    A fan-out scales values linearly, so summing before it gives the same
    totals as summing after it, while the shuffle carries one row per source
    record instead of one per target. With merged edges every summed row
    yields one row per target, so no second aggregate is needed.
    """
    summed = aggregate(df, keys, value)
    return map_dimension(summed, column, merged_edges(mapping), value)
