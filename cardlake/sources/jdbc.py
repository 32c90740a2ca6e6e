"""Export of a keyed table to a relational database over JDBC.

The rows are written in parallel by the executors into a staging table
(Spark's JDBC writer batches per partition). One transaction on the target
database then creates the keyed table if it is absent, upserts every staged
row with a single set-based statement and drops the staging table. If any
statement fails (for instance a null key), the transaction rolls back and
the target keeps its previous rows. Floating NaN is written as NULL and
values are stored exactly as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cardlake.operators.normalize import nan_to_null

# Column types of the created table, by Spark type; anything else is TEXT.
EXPORT_TYPES = [
    (T.StringType, "TEXT"),
    (T.IntegerType, "INTEGER"),
    (T.LongType, "BIGINT"),
    (T.FloatType, "FLOAT"),
    (T.DoubleType, "DOUBLE PRECISION"),
    (T.BooleanType, "BOOLEAN"),
    (T.TimestampType, "TIMESTAMP"),
]


def _quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def column_type(data_type: T.DataType) -> str:
    for spark_type, sql_type in EXPORT_TYPES:
        if isinstance(data_type, spark_type):
            return sql_type
    return "TEXT"


def create_table_sql(schema: T.StructType, table: str, key: str) -> str:
    """DDL for the keyed target table; it leaves an existing table untouched."""
    columns = [f"{_quote(f.name)} {column_type(f.dataType)}" + (" NOT NULL" if f.name == key else "")
               for f in schema.fields]
    columns.append(f"PRIMARY KEY ({_quote(key)})")
    return f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({', '.join(columns)})"


def upsert_sql(table: str, staging: str, columns: Sequence[str], key: str) -> str:
    """One statement that inserts new keys and replaces every other column of existing keys."""
    cols = ", ".join(_quote(c) for c in columns)
    updates = ", ".join(f"{_quote(c)} = EXCLUDED.{_quote(c)}" for c in columns if c != key)
    return (f"INSERT INTO {_quote(table)} ({cols}) SELECT {cols} FROM {_quote(staging)} "
            f"ON CONFLICT ({_quote(key)}) DO UPDATE SET {updates}")


def export_table(df: DataFrame, url: str, table: str, key: str,
                 properties: dict[str, str] | None = None) -> None:
    """Upsert all rows of ``df`` into ``table`` at ``url`` in one transaction."""
    spark = df.sparkSession
    props = dict(properties or {})
    clean = nan_to_null(df)
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    clean.write.jdbc(url, staging, mode="errorifexists", properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.execute(create_table_sql(clean.schema, table, key))
        statement.execute(upsert_sql(table, staging, clean.columns, key))
        statement.execute(f"DROP TABLE {_quote(staging)}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def read_table(spark, url: str, table: str, key: str, properties: dict[str, str] | None = None,
               partitions: int = 1) -> DataFrame:
    """Read an exported table back over JDBC, in ``partitions`` parallel reads split by a hash of ``key``
    (PostgreSQL's ``hashtext``; other databases need their own hash function)."""
    props = dict(properties or {})
    if partitions <= 1:
        return spark.read.jdbc(url, _quote(table), properties=props)
    predicates = [f"MOD(ABS(HASHTEXT({_quote(key)})), {partitions}) = {i}" for i in range(partitions)]
    return spark.read.jdbc(url, _quote(table), predicates=predicates, properties=props)
