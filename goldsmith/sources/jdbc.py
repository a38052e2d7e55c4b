"""Publishing marts to a relational database through Spark's JDBC source.

Rows are written by the executors in batches (``batchsize``), each partition
over its own connection, with ``numPartitions`` capping concurrent
connections. Schema and primary-key DDL run once, on one driver-side
connection. The caller names the database; the library never starts one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

@dataclass(frozen=True)
class JdbcTarget:
    url: str
    schema: str = "gold"
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def properties(self) -> dict[str, str]:
        props = {}
        if self.user:
            props["user"] = self.user
        if self.password:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}"


def _connect(spark: SparkSession, target: JdbcTarget):
    """One driver-side JDBC connection, for DDL only."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties().items():
        if k != "driver":
            props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def _execute(spark: SparkSession, target: JdbcTarget, statements: list[str]) -> None:
    """Run DDL statements on one driver-side connection."""
    conn = _connect(spark, target)
    try:
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def ensure_schema(spark: SparkSession, target: JdbcTarget) -> None:
    """Create the target schema if it is missing."""
    conn = _connect(spark, target)
    try:
        name = target.schema.upper() if target.is_derby else target.schema
        found = conn.getMetaData().getSchemas(None, name)
        exists = found.next()
        found.close()
        if not exists:
            stmt = conn.createStatement()
            stmt.execute(f"CREATE SCHEMA {target.schema}")
            stmt.close()
    finally:
        conn.close()


def replace_table(df: DataFrame, target: JdbcTarget, table: str, key: str, batch_size: int = 1000,
                  max_connections: int = 8) -> None:
    """Replace the table's contents with ``df`` and add a primary key on ``key``.

    The table is recreated, never appended to; the key is added after the
    load so inserts do not pay for index maintenance.
    """
    ensure_schema(spark=df.sparkSession, target=target)
    (
        df.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .jdbc(target.url, target.qualified(table), properties=target.properties())
    )
    _execute(df.sparkSession, target, primary_key_ddl(target, table, key))


def primary_key_ddl(target: JdbcTarget, table: str, key: str) -> list[str]:
    """Statements that make ``key`` the primary key of a freshly loaded table.

    Spark creates columns nullable and quotes their names, so the key column
    is first declared NOT NULL, in the database's own syntax.
    """
    column = f'"{key}"'
    name = target.qualified(table)
    if target.is_derby:
        not_null = f"ALTER TABLE {name} ALTER COLUMN {column} NOT NULL"
    else:
        not_null = f"ALTER TABLE {name} ALTER COLUMN {column} SET NOT NULL"
    return [not_null, f"ALTER TABLE {name} ADD CONSTRAINT {table}_pk PRIMARY KEY ({column})"]


def read_table(spark: SparkSession, target: JdbcTarget, table: str, partition_column: str | None = None,
               num_partitions: int = 8) -> DataFrame:
    """Read a table back; with a numeric ``partition_column`` the read is split
    into ``num_partitions`` ranges between its bounds, one connection each."""
    if partition_column is None:
        return spark.read.jdbc(target.url, target.qualified(table), properties=target.properties())
    column = f'"{partition_column}"'
    bounds = spark.read.jdbc(
        target.url,
        f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {target.qualified(table)}) bounds",
        properties=target.properties(),
    ).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(target.url, target.qualified(table), properties=target.properties())
    return spark.read.jdbc(target.url, target.qualified(table), column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=target.properties())


def verify_loaded(spark: SparkSession, target: JdbcTarget, table: str, key: str, expected_rows: int) -> DataFrame:
    """Read the table back: row count and distinct key count against the expectation."""
    back = read_table(spark, target, table)
    return back.agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_distinct(key).alias("distinct_keys")
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(expected_rows).cast("bigint").alias("expected_rows"),
        "loaded_rows",
        "distinct_keys",
        ((F.col("loaded_rows") == expected_rows) & (F.col("distinct_keys") == expected_rows)).alias("is_valid"),
    )
