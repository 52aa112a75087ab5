"""Readers and writers for the file formats datasets arrive in.

Schemas are bound by column name, never by position: mapping and lookup files
order their columns differently, and a positional schema would silently swap
them. Ids are strings so that county ``06073`` keeps its leading zero.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv_typed(spark: SparkSession, path: str, columns: Mapping[str, str], default: str = "string") -> DataFrame:
    """Read a headed CSV and cast each column by name to its declared type.

    Every field is read as text first, so no inference can strip leading zeros;
    columns not named in ``columns`` get ``default``. Empty fields read as null.
    """
    header = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return header.select(
        *[F.col(f"`{c}`").cast(columns.get(c, default)).alias(c) for c in header.columns]
    )


def read_csv_inferred(spark: SparkSession, path: str, id_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed CSV with inferred types, keeping the declared id columns as strings."""
    reader = spark.read.option("header", True).option("inferSchema", True)
    if id_columns:
        # Declared ids are pinned to strings; inference only decides the rest.
        inferred = reader.csv(path).schema
        fields = [
            StructField(f.name, StringType(), True) if f.name in id_columns else f
            for f in inferred.fields
        ]
        return spark.read.option("header", True).schema(StructType(fields)).csv(path)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one JSON object per line; fields absent from an object read as null."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read a Parquet file, a folder, or (``recursive``) a nested tree of part files.

    Recursive lookup turns off partition discovery, so use it only for trees
    whose folder names carry no partition values.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, files: int | None = None, partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Write Snappy Parquet; ``files`` caps the file count.

    By default an existing path is an error, so nothing is ever removed; pass
    ``mode="overwrite"`` only for a folder the caller itself created.
    """
    if files is not None:
        df = df.coalesce(files)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write a headed CSV; nulls become empty fields and an existing path is an error.

    Blanks around values are kept (Spark trims them by default when writing).
    """
    if files is not None:
        df = df.coalesce(files)
    (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write JSON lines; string ids stay quoted strings, null fields are omitted.

    An existing path is an error unless ``mode`` says otherwise.
    """
    if files is not None:
        df = df.coalesce(files)
    df.write.mode(mode).json(path)


def read_records(spark: SparkSession, path: str, fmt: str = "csv", columns: Mapping[str, str] | None = None) -> DataFrame:
    """Load a small record, mapping or subset table from CSV or JSON and cache it."""
    if fmt == "csv":
        df = read_csv_typed(spark, path, columns or {})
    elif fmt == "json":
        df = read_json_lines(spark, path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.cache()


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str], what: str) -> None:
    """Fail early when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def read_associations(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Load declared association tuples from CSV files, folders of them, or Parquet tables.

    Each CSV file's header names the dimensions its rows cover (a folder may
    hold files such as ``sector__subsector.csv`` and
    ``geography__subsector.csv``); a path ending in ``.parquet`` is read as a
    table. CSV files are found with Spark's file listing, grouped by their
    column set and read one scan per group; the groups are then stacked by
    column name, with null where a file does not name a dimension (a null
    means every record of that dimension).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames: list[DataFrame] = [spark.read.parquet(p) for p in paths if p.rstrip("/").endswith(".parquet")]
    csv_roots = [p for p in paths if not p.rstrip("/").endswith(".parquet")]
    if csv_roots:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", True)
            .load(csv_roots)
            .select("path")
        )
        # Association declarations are a handful of files: their names are a short list.
        files = sorted(r.path for r in listing.collect())
        by_columns: dict[tuple[str, ...], list[str]] = {}
        for f in files:
            header = tuple(spark.read.option("header", True).csv(f).columns)
            by_columns.setdefault(header, []).append(f)
        for header, group in by_columns.items():
            frames.append(spark.read.option("header", True).schema(", ".join(f"`{c}` string" for c in header)).csv(group))
    if not frames:
        raise ValueError("no association files found")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
