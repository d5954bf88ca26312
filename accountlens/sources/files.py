"""File formats, catalog tables, ad-hoc SQL and raw ingestion with lineage columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Date format of exported and imported files.
DATE_FORMAT = "yyyy-MM-dd"
#: Timestamp formats of exported and imported files, with microseconds so nothing is lost:
#: zoned timestamps carry their offset, local (NTZ) timestamps none.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TEXT_FORMATS = {"dateFormat": DATE_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
                 "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             date_cols: tuple[str, ...] = (), multi_line: bool = True) -> DataFrame:
    """Header CSV with quoted values; typed by ``schema`` when given, else inferred.

    Values may hold line breaks, so a file is read by one task. If they don't, ``multi_line=False``
    splits large files over tasks.

    An empty quoted value reads back as '' and an unquoted empty field as null,
    matching :func:`write_csv`. ``date_cols`` are parsed as yyyy-MM-dd when
    the schema is inferred.
    """
    # The parser hands an unquoted empty field over as nullValue and a quoted one
    # as emptyValue; a nullValue no text can hold keeps the two apart.
    reader = (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
              .options(**_TEXT_FORMATS).option("nullValue", "\u0000").option("emptyValue", ""))
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    return df.withColumns({c: F.try_to_date(F.col(c).cast("string"), F.lit(DATE_FORMAT)) for c in date_cols})


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV that reads back unchanged with :func:`read_csv`.

    Values with commas, quotes or line breaks are quoted, '' is written as a
    quoted empty value and null as an unquoted empty field; surrounding white
    space is kept.
    """
    (df.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .options(**_TEXT_FORMATS).option("emptyValue", '""')
     .csv(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multi_line: bool = False) -> DataFrame:
    """JSON Lines (or one JSON array per file with ``multi_line``); a missing path is an error."""
    reader = spark.read.option("multiLine", multi_line).options(**_TEXT_FORMATS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines in UTF-8, nulls written as explicit nulls."""
    df.write.option("ignoreNullFields", False).options(**_TEXT_FORMATS).json(path)


def ingest_raw(df: DataFrame, source: str, source_object: str, fields: list[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """A source landed unchanged, with lineage columns ``source`` and ``source_object``.

    All fields are kept by default; ``fields`` and ``where`` select columns and rows.
    """
    out = df.select(*fields) if fields else df
    if where is not None:
        out = out.where(where)
    return out.withColumns({"source": F.lit(source), "source_object": F.lit(source_object)})


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace (database) if it is missing, under ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def write_table(df: DataFrame, namespace: str, name: str, partition_by: tuple[str, ...] = (),
                properties: dict[str, str] | None = None) -> str:
    """Overwrite ``namespace.name`` as a Parquet catalog table; returns the qualified name."""
    qualified = f"`{namespace}`.`{name}`"
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified)
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        df.sparkSession.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({props})")
    return qualified


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the tables in a namespace."""
    return sorted(t.name for t in spark.catalog.listTables(namespace))


def multiset_matches(original: DataFrame, round_trip: DataFrame) -> DataFrame:
    """Row count of ``original`` and rows of ``round_trip`` equal to an original row, with multiplicity.

    Both sides are stacked with a side tag and counted per distinct row in
    one aggregate (grouping treats nulls as equal); the smaller of the two
    counts is taken per row. Summed, it equals the row count exactly when
    the two are the same multiset. One shuffle, combined map-side, so many
    copies of one row cost no more than one. Returns one row with
    ``rows_written`` and ``rows_matched``.
    """
    cols = original.columns
    side = "__side"
    both = (original.select(*cols, F.lit(0).alias(side))
            .unionByName(round_trip.select(*cols, F.lit(1).alias(side))))
    per_row = both.groupBy(*cols).agg(F.count_if(F.col(side) == 0).alias("n_a"),
                                      F.count_if(F.col(side) == 1).alias("n_b"))
    return per_row.agg(F.coalesce(F.sum("n_a"), F.lit(0)).cast("long").alias("rows_written"),
                       F.coalesce(F.sum(F.least("n_a", "n_b")), F.lit(0)).cast("long").alias("rows_matched"))
