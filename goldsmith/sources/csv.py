"""Raw tables delivered as header CSV files, found recursively below a root.

A table's files are named ``{table}.csv`` and may sit in any nested folder. Each
file is read by its own header, so files may order their columns differently and
lack some that others have; their rows are null there. Declared columns get
their declared type. Columns and tables that nobody declared are kept: text if
any field is quoted, else numbers or booleans where all fields are.

A quoted field is always text, so ``"NA"``, ``"None"`` and ``""`` are values.
Unquoted, the same words and an empty field mean a missing value.
"""

from __future__ import annotations

import csv
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goldsmith.sources.catalog import TABLES

#: What source systems write, unquoted, for a missing value.
NULL_WORDS = ("", "NA", "null", "None")
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
_RECORD = r'(?:"(?:[^"]++|"")*+"|[^"\r\n])++'


def discover_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables that have at least one ``{name}.csv`` below ``root``.

    Only file paths are read; the result is one short name per table.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select(F.regexp_extract("path", r"([^/]+)\.csv$", 1).alias("table_name"))
        .distinct()
    )
    return sorted(r["table_name"] for r in files.collect())


def _records(spark: SparkSession, root: str, name: str, multiline: bool) -> tuple[list[str], DataFrame]:
    """The different headers of a table's files, sorted, and every other record as one text beside its header."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"{name}.csv")
    if multiline:
        records = (reader.text(root, wholetext=True).select(F.regexp_extract_all("value", F.lit(_RECORD), F.lit(0)).alias("_all"))
                   .select(F.get("_all", F.lit(0)).alias("_header"), F.slice("_all", 2, F.greatest(F.size("_all") - 1, F.lit(0))).alias("_records")))
        headers = [r[0] for r in records.select("_header").distinct().collect()]
        return sorted(h for h in headers if h is not None), records.select("_header", F.explode("_records").alias("_record"))
    # A file's header is its first line that isn't blank. Only different headers reach the driver.
    # Spark groups by hash where something is collected; for the least text alone it would sort all lines.
    first = (reader.text(root).where("trim(value) <> ''")
             .select("value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_line"))
             .groupBy("_file").agg(F.min_by("value", F.struct("_block", "_line")).alias("_header"), F.collect_set(F.lit(True)).alias("_seen"))
             .where(F.size("_seen") > 0).drop("_seen"))
    headers = sorted(r[0] for r in first.select("_header").distinct().collect())
    # Read as a table whose only column is the whole line: Spark splits large files and drops each header.
    lines = reader.schema("_record string").option("header", "true").option("sep", "\u0001").option("quote", "").csv(root)
    if len(headers) == 1:
        return headers, lines.withColumn("_header", F.lit(headers[0]))
    return headers, lines.select("_record", F.col("_metadata.file_path").alias("_file")).join(first, "_file").drop("_file")


def _undeclared_types(fields: DataFrame, columns: list[str]) -> dict[str, str]:
    """A type for each column that all its fields fit, found in one pass."""
    if not columns:
        return {}
    fits = {"bigint": "try_cast({} AS BIGINT)", "double": "try_cast({} AS DOUBLE)", "boolean": "try_cast({} AS BOOLEAN)"}
    row = fields.agg(*[
        F.expr(f"coalesce(bool_and(NOT `{c}`.quoted AND {cast.format(f'`{c}`.value')} IS NOT NULL) FILTER (WHERE `{c}`.value IS NOT NULL), false)")
        .alias(f"{i}_{kind}") for i, c in enumerate(columns) for kind, cast in fits.items()]).first()
    return {c: next((kind for kind in fits if row[f"{i}_{kind}"]), "string") for i, c in enumerate(columns)}


def _field(raw: Column) -> Column:
    quoted = raw.startswith('"')
    text = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.struct(quoted.alias("quoted"), F.when(quoted, text).when(~raw.isin(*NULL_WORDS), raw).alias("value"))


def read_csv_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
                   multiline: bool = False) -> DataFrame:
    """All ``{name}.csv`` files below ``root`` as one DataFrame.

    Columns come in the order of the header. If files have different headers,
    the declared columns come first, as declared, then the others by name.

    ``schema`` gives the declared types (by default those of the catalog); a
    declared column that no file has is an error, and so is a record with
    too few or too many fields for its file's header. With ``multiline``, quoted fields may hold line
    breaks; then each file is read by one task.
    """
    if schema is None:
        schema = TABLES[name].schema if name in TABLES else StructType([])
    texts, records = _records(spark, root, name, multiline)
    headers = [next(csv.reader([text])) for text in texts]
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}
    found = {c for header in headers for c in header}
    if missing := [c for c in declared if c not in found]:
        raise ValueError(f"{name}.csv lacks the columns {', '.join(missing)}")
    columns = headers[0] if len(headers) == 1 else [*declared, *sorted(found - declared.keys())]
    nth = F.array_position(F.array(*map(F.lit, texts)), F.col("_header")).cast("int") - 1
    of_header = lambda values: F.get(F.array(*map(F.lit, values)), F.col("_nth"))
    split = F.regexp_extract_all(F.concat(F.lit(","), F.col("_record")), F.lit(_FIELD), F.lit(1))
    checked = F.when(F.size("_f") == of_header([len(h) for h in headers]), F.col("_f")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name}.csv: wrong number of fields in "), F.col("_record"))).cast("array<string>"))
    place = {c: of_header([h.index(c) if c in h else -1 for h in headers]) for c in columns}
    fields = records.select("_record", nth.alias("_nth"), split.alias("_f")).select("_nth", checked.alias("_f")).select(
        *[_field(F.get("_f", place[c])).alias(c) for c in columns])
    types = declared | _undeclared_types(fields, [c for c in columns if c not in declared])
    return fields.select(*[F.col(f"`{c}`.value").cast(types[c]).alias(c) for c in columns])


def read_csv_tables(spark: SparkSession, root: str, multiline: bool = False) -> dict[str, DataFrame]:
    """Every table found below ``root``, keyed by name."""
    return {name: read_csv_table(spark, root, name, multiline=multiline) for name in discover_tables(spark, root)}


class CsvSource:
    """The raw tables of a CSV delivery, for the same uses as ``RawSource``."""

    def __init__(self, spark: SparkSession, root: str, multiline: bool = False):
        self.spark = spark
        self.root = root
        self._multiline = multiline
        self._frames: dict[str, DataFrame] = {}

    @cached_property
    def others(self) -> list[str]:
        """Delivered tables that the catalog doesn't know."""
        return [name for name in discover_tables(self.spark, self.root) if name not in TABLES]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_csv_table(self.spark, self.root, name, multiline=self._multiline)
        return self._frames[name]

    def stored(self, name: str) -> DataFrame:
        return self[name]
