"""Registration checks. Each returns a DataFrame of violations, empty when clean.

Checks are set differences and grouped counts: anti joins against records
and lookups, and counts per key. A series' missing clock steps are the
difference between the clock and the set of steps it holds (a set no larger
than the clock), never a join against a grid as large as the data.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcube.functions.time import grid_instant, on_grid, step_index
from loadcube.operators.timealign import HourlyClock
from loadcube.runtime import checked_broadcast, ensure_checkpoint_dir


def record_problems(records: DataFrame, record_set: str | Column, id_column: str = "id", trivial: bool = False) -> DataFrame:
    """Null ids and ids held by more than one row of a record set.

    Output ``(record_set, id, problem, rows)``; ``record_set`` is a name or a
    column (to check several sets stored in one table). A ``trivial`` set (a
    dimension the facts do not store) must hold exactly one record; otherwise
    one ``not_one_record`` row gives its record count.
    """
    set_col = F.lit(record_set) if isinstance(record_set, str) else record_set
    counts = records.groupBy(set_col.alias("record_set"), F.col(id_column).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    problem = F.when(F.col("id").isNull(), F.lit("null_id")).when(F.col("rows") > 1, F.lit("repeated_id"))
    out = counts.select("record_set", "id", problem.alias("problem"), "rows").where(F.col("problem").isNotNull())
    if not trivial:
        return out
    sizes = counts.groupBy("record_set").agg(F.sum("rows").alias("rows")).where(F.col("rows") != 1)
    return out.unionByName(sizes.select("record_set", F.lit(None).cast("string").alias("id"), F.lit("not_one_record").alias("problem"), "rows"))


def step_counts(df: DataFrame, series: str = "id", time: str = "timestamp") -> DataFrame:
    """Rows per series and time step: the one reduction of the facts that the
    time-step, key and association checks all derive from. It is checkpointed, so
    the facts are read once."""
    return _counted(df, [series, time])


def _counted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).checkpoint()


def time_step_problems(
    df: DataFrame | None,
    clock: HourlyClock,
    series: str = "id",
    time: str = "timestamp",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Missing, repeated and off-grid steps of hourly series.

    Output ``(series, time, problem, rows)``: ``missing`` for a grid step with no
    row (rows 0), ``repeated`` for a step held by two or more rows, ``off_grid``
    for a stamp that is not a grid step (rows = count). A stamp can be both
    repeated and off the grid. ``counts`` may pass a precomputed
    ``step_counts`` frame instead of the rows.
    """
    counts = counts if counts is not None else step_counts(df, series, time)
    repeated = counts.where(F.col("rows") > 1).select(series, time, F.lit("repeated").alias("problem"), "rows")
    off = counts.where(~on_grid(F.col(time), clock.start, clock.steps)).select(
        series, time, F.lit("off_grid").alias("problem"), "rows"
    )
    # Each series' present steps form a set no larger than the clock, so the
    # missing steps come from a set difference per series instead of a join
    # against a full grid as large as the data.
    idx = step_index(F.col(time), clock.start)
    present = (
        counts.where(on_grid(F.col(time), clock.start, clock.steps))
        .groupBy(series)
        .agg(F.collect_set(idx).alias("__have"))
    )
    ids = counts.select(series).distinct()
    every = F.sequence(F.lit(0).cast("long"), F.lit(clock.steps - 1).cast("long"))
    have = F.coalesce(F.col("__have"), F.array().cast("array<bigint>"))
    missing = (
        ids.join(present, series, "left")
        .select(series, F.explode(F.array_except(every, have)).alias("__i"))
        .select(series, grid_instant(F.col("__i"), clock.start).alias(time), F.lit("missing").alias("problem"), F.lit(0).cast("long").alias("rows"))
    )
    return missing.unionByName(repeated).unionByName(off)


def week_step_problems(df: DataFrame, series: str = "id") -> DataFrame:
    """Missing, repeated and off-grid steps of a representative-week clock.

    The grid per series is every month 1-12, weekday 0-6 (Monday first) and
    hour 0-23: 2,016 steps.
    """
    keys = ["month", "day_of_week", "hour"]
    counts = _counted(df, [series, *keys])
    valid = F.col("month").between(1, 12) & F.col("day_of_week").between(0, 6) & F.col("hour").between(0, 23)
    repeated = counts.where(F.col("rows") > 1).select(series, *keys, F.lit("repeated").alias("problem"), "rows")
    off = counts.where(~F.coalesce(valid, F.lit(False))).select(series, *keys, F.lit("off_grid").alias("problem"), "rows")
    step = (F.col("month") - 1) * 168 + F.col("day_of_week") * 24 + F.col("hour")
    present = counts.where(F.coalesce(valid, F.lit(False))).groupBy(series).agg(F.collect_set(step).alias("__have"))
    ids = counts.select(series).distinct()
    every = F.sequence(F.lit(0), F.lit(12 * 7 * 24 - 1))
    have = F.coalesce(F.col("__have"), F.array().cast("array<int>"))
    missing = (
        ids.join(present, series, "left")
        .select(series, F.explode(F.array_except(every, have)).alias("__i"))
        .select(
            series,
            (F.floor(F.col("__i") / 168) + 1).cast("int").alias("month"),
            F.floor(F.pmod(F.col("__i"), F.lit(168)) / 24).cast("int").alias("day_of_week"),
            F.pmod(F.col("__i"), F.lit(24)).cast("int").alias("hour"),
            F.lit("missing").alias("problem"),
            F.lit(0).cast("long").alias("rows"),
        )
    )
    return missing.unionByName(repeated).unionByName(off)


# Mapping types whose sources may have only one target, whose targets only one
# source, and whose weights must be 1 (or absent).
ONE_TARGET_TYPES = ("one_to_one", "one_to_one_explicit_multipliers", "many_to_one_aggregation")
ONE_SOURCE_TYPES = ("one_to_one", "one_to_one_explicit_multipliers")
UNWEIGHTED_TYPES = ("one_to_one", "many_to_one_aggregation")
ASSIGNMENT_TYPES = ("many_to_one_assignment",)


def mapping_problems(mappings: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Repeated edges, cardinality breaks and weights that break the declared type.

    ``mappings`` holds ``(mapping_id, mapping_type, from_id, to_id, from_fraction)``
    for any number of mappings. Output ``(mapping_id, problem, ref)``.
    Explicit-multiplier weight sums are never checked.
    """
    edge_ref = F.concat(F.col("from_id"), F.lit("->"), F.coalesce(F.col("to_id"), F.lit("")))
    typed = mappings.select("mapping_id", "mapping_type", "from_id", "to_id", "from_fraction")

    repeated = (
        typed.groupBy("mapping_id", "from_id", "to_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("mapping_id", F.lit("repeated_edge").alias("problem"), edge_ref.alias("ref"))
    )
    many_targets = (
        typed.where(F.col("mapping_type").isin(*ONE_TARGET_TYPES) & F.col("to_id").isNotNull())
        .groupBy("mapping_id", "from_id").agg(F.count_distinct("to_id").alias("n"))
        .where(F.col("n") > 1)
        .select("mapping_id", F.lit("many_targets").alias("problem"), F.col("from_id").alias("ref"))
    )
    many_sources = (
        typed.where(F.col("mapping_type").isin(*ONE_SOURCE_TYPES) & F.col("to_id").isNotNull())
        .groupBy("mapping_id", "to_id").agg(F.count_distinct("from_id").alias("n"))
        .where(F.col("n") > 1)
        .select("mapping_id", F.lit("many_sources").alias("problem"), F.col("to_id").alias("ref"))
    )
    weight = (
        typed.where(
            F.col("mapping_type").isin(*UNWEIGHTED_TYPES)
            & F.col("from_fraction").isNotNull()
            & (F.col("from_fraction") != 1.0)
        )
        .select("mapping_id", F.lit("weight_not_one").alias("problem"), edge_ref.alias("ref"))
        .distinct()
    )
    target_sum = (
        typed.where(F.col("mapping_type").isin(*ASSIGNMENT_TYPES) & F.col("to_id").isNotNull())
        .groupBy("mapping_id", "to_id").agg(F.sum(F.coalesce("from_fraction", F.lit(1.0))).alias("s"))
        .where(F.abs(F.col("s") - 1.0) > tolerance)
        .select("mapping_id", F.lit("target_sum").alias("problem"), F.col("to_id").alias("ref"))
    )
    return repeated.unionByName(many_targets).unionByName(many_sources).unionByName(weight).unionByName(target_sum)


def association_tuples(assoc: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Label each declared tuple with the dimensions it names and its values.

    ``dimensions`` joins the names of the non-null columns among ``dims`` (in
    that order) with ``__``; ``tuple`` joins their values the same way.
    """
    names = F.concat_ws("__", *[F.when(F.col(d).isNotNull(), F.lit(d)) for d in dims])
    values = F.concat_ws("__", *[F.col(d) for d in dims])
    return assoc.withColumn("dimensions", names).withColumn("tuple", values)


def expected_keys(records: Mapping[str, DataFrame], expected: DataFrame, missing: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Key tuples a dataset must hold: declared tuples widened to every record, minus gaps.

    ``records`` gives the record ids (one-column frames) of dimensions that a
    declared tuple may leave null, meaning every record; ``expected`` and
    ``missing`` hold declared tuples over ``dims``. The expected tuples are
    joined to the record lists on their null pattern, which is a product of
    record tables bounded by their sizes; a gap removes every tuple it matches
    on its non-null columns.
    """
    exp = expected.select(*dims).distinct()
    for dim, recs in records.items():
        ids = recs.select(F.col(recs.columns[0]).alias("__rec")).distinct()
        named = exp.where(F.col(dim).isNotNull())
        widened = exp.where(F.col(dim).isNull()).drop(dim).crossJoin(checked_broadcast(ids)).withColumnRenamed("__rec", dim)
        exp = named.unionByName(widened).distinct()
    gaps = missing.select(*[F.col(d).alias(f"__m_{d}") for d in dims]).distinct()
    # One equi-join for each set of dimensions that gaps may name.
    for named in [c for n in range(1, len(dims) + 1) for c in combinations(dims, n)]:
        pattern = [F.col(f"__m_{d}").isNotNull() if d in named else F.col(f"__m_{d}").isNull() for d in dims]
        some = gaps.where(functools.reduce(lambda a, b: a & b, pattern))
        exp = exp.join(checked_broadcast(some), [F.col(d) == F.col(f"__m_{d}") for d in named], "left_anti")
    return exp


def present_vs_expected(present: DataFrame, expected: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Expected tuples with no data (``missing``) and data tuples outside the expected set (``unexpected``)."""
    cond = [present[d].eqNullSafe(expected[d]) for d in dims]
    missing = expected.join(present, cond, "left_anti").select(*dims, F.lit("missing").alias("problem"))
    unexpected = present.join(expected, cond, "left_anti").select(*dims, F.lit("unexpected").alias("problem"))
    return missing.unionByName(unexpected)


def unmet_requirements(present: DataFrame, required: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Required tuples that no present tuple satisfies.

    A requirement names values for some of ``dims`` (its non-null columns) and
    is met when a present tuple has those values together. Each present tuple
    is labelled with every set of its dimensions, so one equi-join
    on ``(dimensions, tuple)`` checks requirements of any shape.
    """
    labels = []
    for size in range(0, len(dims) + 1):
        for subset in combinations(dims, size):
            labels.append(
                F.struct(
                    F.lit("__".join(subset)).alias("dimensions"),
                    F.concat_ws("__", *[F.col(d) for d in subset]).alias("tuple"),
                    _all_present(subset).alias("complete"),
                )
            )
    present_labels = (
        present.select(F.explode(F.array(*labels)).alias("__l"))
        .where(F.col("__l.complete"))
        .select("__l.dimensions", "__l.tuple")
        .distinct()
    )
    req = association_tuples(required, dims).select("dimensions", "tuple").distinct()
    return req.join(present_labels, ["dimensions", "tuple"], "left_anti")


def _all_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


# Largest number of identical rows one generated chunk re-creates.
COPY_CHUNK_ROWS = 1_000_000


def quarantine_reasons(
    df: DataFrame,
    values: Sequence[str],
    known_ids: DataFrame,
    clock: HourlyClock,
    series: str = "id",
    time: str = "timestamp",
) -> DataFrame:
    """Tag each row with the first reason that applies, or null when clean.

    Reasons in order: ``no_lookup`` (the series is not in ``known_ids``),
    ``off_grid`` (the stamp is not a clock step), ``conflict`` (another row has
    the same series and stamp with different values, nulls equal), ``repeat``
    (an exact copy of a row already counted: of n identical rows, n - 1).

    Identical rows are first reduced to one row with a count (a hash
    aggregate that combines map-side, so a group of copies holding a large
    share of all rows never reaches one task whole). Conflicts are decided on
    the reduced rows, and the copies are re-created in chunks of at most
    ``COPY_CHUNK_ROWS`` rows that are spread over tasks before expanding.
    """
    columns = df.columns
    group_cols = [series, time, *values]
    groups = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    variants = groups.groupBy(series, time).agg(F.count(F.lit(1)).alias("__variants"))
    known = known_ids.select(F.col(known_ids.columns[0]).alias("__known")).distinct()
    flagged = (
        groups.join(variants, [series, time], "inner")
        .join(checked_broadcast(known), F.col(series) == F.col("__known"), "left")
    )
    base = (
        F.when(F.col("__known").isNull(), F.lit("no_lookup"))
        .when(~on_grid(F.col(time), clock.start, clock.steps), F.lit("off_grid"))
        .when(F.col("__variants") > 1, F.lit("conflict"))
    )
    flagged = flagged.select(*group_cols, "__n", base.alias("__base"))
    first = flagged.select(*group_cols, F.col("__base").alias("reason"))
    extra = flagged.where(F.col("__n") > 1).select(
        *group_cols,
        F.coalesce(F.col("__base"), F.lit("repeat")).alias("reason"),
        (F.col("__n") - 1).alias("__extra"),
    )
    chunks = extra.select(
        *group_cols,
        "reason",
        "__extra",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("__extra") - 1) / COPY_CHUNK_ROWS).cast("long"))).alias("__chunk"),
    )
    size = F.least(F.lit(COPY_CHUNK_ROWS).cast("long"), F.col("__extra") - F.col("__chunk") * COPY_CHUNK_ROWS)
    copies = (
        chunks.repartition(*group_cols, "__chunk")
        .select(*group_cols, "reason", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("__i"))
        .drop("__i")
    )
    return first.unionByName(copies).select(*columns, "reason")


def unmapped_records(used: DataFrame, mapping: DataFrame) -> DataFrame:
    """Records the data uses (one-column frame) that have no edge with a target.

    Such records would vanish silently in the mapping join.
    """
    ids = used.select(F.col(used.columns[0]).alias("id")).distinct()
    sources = mapping.where(F.col("to_id").isNotNull()).select(F.col("from_id").alias("__src")).distinct()
    return ids.join(checked_broadcast(sources), F.col("id") == F.col("__src"), "left_anti")


def unknown_edge_ids(mapping: DataFrame, records: DataFrame, side: str) -> DataFrame:
    """Distinct ``from_id`` or ``to_id`` values of a mapping that are not records."""
    column = "from_id" if side == "source" else "to_id"
    known = records.select(F.col(records.columns[0]).alias("__rec")).distinct()
    ids = mapping.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()
    return ids.join(checked_broadcast(known), F.col("id") == F.col("__rec"), "left_anti")
