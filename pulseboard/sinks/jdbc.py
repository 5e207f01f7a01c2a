"""Publishing a checked report into a relational database over JDBC.

The table is created once with its key and not-null rules declared in the
database, then each publish truncates and appends, so the database keeps
enforcing the rules on every load.  The JDBC driver for the target database
must be on the cluster's class path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SQL_TYPES = {"string": "TEXT", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE PRECISION"}


def create_table_ddl(table: str, schema: T.StructType, key: str, not_null: Sequence[str]) -> str:
    """CREATE TABLE text with a primary key and NOT NULL columns, for a table that may exist.

    Text has no length limit, except in the key, which some databases can't index otherwise.
    """
    cols = []
    for f in schema.fields:
        sql_type = _SQL_TYPES[f.dataType.simpleString()]
        if f.name == key and sql_type == "TEXT":
            sql_type = "VARCHAR(255)"
        rule = " NOT NULL" if f.name == key or f.name in not_null else ""
        cols.append(f"{f.name} {sql_type}{rule}")
    cols.append(f"PRIMARY KEY ({key})")
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)})"


def _execute(df: DataFrame, url: str, statement: str, properties: dict) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().execute(statement)
    finally:
        conn.close()


def publish_jdbc(df: DataFrame, url: str, table: str, key: str, not_null: Sequence[str] = (),
                 properties: dict | None = None) -> DataFrame:
    """Replace the rows of a database table with ``df`` and return the table read back.

    The table is created with its rules when missing; the load truncates it
    and appends, keeping the declared key and not-null constraints.
    """
    props = dict(properties or {})
    _execute(df, url, create_table_ddl(table, df.schema, key, not_null), props)
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=props))
    return df.sparkSession.read.jdbc(url, table, properties=props).select(*df.columns)
