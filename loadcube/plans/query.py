"""A general query over aligned rows: filters, mappings to a result grain, result options.

A query is a plain Python spec, not a parsed file. ``run_query`` applies, in
order: filters on the dataset's own records; result filters on mapped
dimensions, pushed back through the mappings to the source records they come
from (so facts are cut before they are mapped, which Catalyst cannot do for a
filter on a join's output column); every mapping as a chained broadcast join;
one final aggregate at the result grain; the result filters again (a source
may also feed targets outside the filter); then the result zone, display
names and sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcube.functions.time import wall_clock
from loadcube.operators.filters import filter_dimensions
from loadcube.operators.joins import replace_ids_with_names, source_ids_for
from loadcube.operators.mapping import compose_mappings, edges, map_dimension
from loadcube.runtime import checked_broadcast

AGGREGATIONS = {"sum": F.sum, "max": F.max, "min": F.min, "mean": F.avg, "count": F.count}


@dataclass(frozen=True)
class QuerySpec:
    """What a query returns.

    ``keys``: the result grain; every other dimension is aggregated away.
    ``mappings``: ``(dimension, mapping)`` pairs applied in order (a dimension
    may be mapped more than once, hop after hop). ``dataset_filters``: record
    ids per dimension before mapping. ``filters``: record ids per dimension of
    the result. ``aggregation``: sum, max, min, mean or count of the mapped
    ``value`` rows. ``time_zone``: adds ``local_time``, the result
    instants' wall clock there. ``names``: record tables ``(id, name)`` whose
    names replace ids as the last step. ``sort``: result columns, ascending.
    """

    keys: tuple[str, ...]
    mappings: tuple[tuple[str, DataFrame], ...] = ()
    dataset_filters: Mapping[str, Sequence[str]] = field(default_factory=dict)
    filters: Mapping[str, Sequence[str]] = field(default_factory=dict)
    aggregation: str = "sum"
    time_zone: str | None = None
    names: Mapping[str, DataFrame] = field(default_factory=dict)
    sort: tuple[str, ...] = ()


def _chain(mappings: Sequence[DataFrame]) -> DataFrame:
    out = mappings[0]
    for m in mappings[1:]:
        out = compose_mappings(out, m)
    return out


def run_query(rows: DataFrame, spec: QuerySpec, value: str = "value") -> DataFrame:
    """Run ``spec`` over stacked, aligned rows (dimension columns, time and ``value``)."""
    if spec.aggregation not in AGGREGATIONS:
        raise ValueError(f"unknown aggregation: {spec.aggregation}")
    rows = filter_dimensions(rows, spec.dataset_filters) if spec.dataset_filters else rows
    by_dim: dict[str, list[DataFrame]] = {}
    for dim, mapping in spec.mappings:
        by_dim.setdefault(dim, []).append(mapping)
    for dim, ids in spec.filters.items():
        if dim in by_dim:
            sources = source_ids_for(edges(_chain(by_dim[dim])), list(ids)).withColumnRenamed("from_id", "__src")
            rows = rows.join(checked_broadcast(sources), F.col(dim) == F.col("__src"), "left_semi")
        elif dim in rows.columns:
            rows = filter_dimensions(rows, {dim: ids})
    last = {dim: i for i, (dim, _) in enumerate(spec.mappings)}
    for i, (dim, mapping) in enumerate(spec.mappings):
        # A source may feed several targets; those that were not asked for go before the sum.
        if dim in spec.filters and i == last[dim]:
            mapping = mapping.where(F.col("to_id").isin(list(spec.filters[dim])))
        rows = map_dimension(rows, dim, mapping, value)
    agg = AGGREGATIONS[spec.aggregation]
    out = rows.groupBy(*spec.keys).agg(agg(value).alias(value))
    out = filter_dimensions(out, {d: ids for d, ids in spec.filters.items() if d in spec.keys})
    if spec.time_zone is not None:
        out = out.withColumn("local_time", wall_clock(F.col("timestamp"), spec.time_zone))
    for dim, records in spec.names.items():
        out = replace_ids_with_names(out, dim, records)
    return out.orderBy(*spec.sort) if spec.sort else out


def project_query_for_states(spark: SparkSession, data_dir: str, states: tuple[str, ...] = ("KX", "DL")) -> DataFrame:
    """Commercial load of chosen states by project metric, five-year model year and hour.

    The state filter is pushed through the county-to-state mapping, so only the
    chosen states' counties are mapped and aggregated.
    """
    from loadcube.plans.datasets import commercial_project_rows, model_year_mapping, with_model_year
    from loadcube.sources.tables import Tables

    t = Tables(spark, data_dir)
    rows = with_model_year(commercial_project_rows(t))
    spec = QuerySpec(
        keys=("geography", "metric", "model_year", "timestamp"),
        mappings=(("geography", t.mapping("county_to_state")), ("model_year", model_year_mapping(t, five_year=True))),
        filters={"geography": list(states)},
    )
    return run_query(rows, spec)


# Reference SQL (DuckDB, tables registered as views under their names) for the
# registered query above.
