"""Keyed upsert into a database table over JDBC, one transaction per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dayforge.operators.merge import reject_duplicate_keys


def upsert_statement(dialect: str, table: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """The insert-or-update statement from a staging table into ``table``."""
    values = [c for c in columns if c not in keys]
    cols = ", ".join(columns)
    if dialect == "postgresql":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in values)
        action = f"DO UPDATE SET {updates}" if values else "DO NOTHING"
        return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} ON CONFLICT ({', '.join(keys)}) {action}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in values)
    insert_values = ", ".join(f"s.{c}" for c in columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {updates}" if values else ""
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on}{matched}"
        f" WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({insert_values})"
    )


def jdbc_upsert(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict | None = None,
    dialect: str | None = None,
    batch_size: int = 10000,
) -> None:
    """Insert rows, or overwrite every non-key column on a key conflict, in one transaction.

    The rows are first bulk-written in parallel to a staging table (duplicate source keys
    fail the job before anything reaches the target); one statement then applies the
    staging table to the target and commits, so the target sees all rows or none.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    dialect = dialect or ("postgresql" if url.startswith("jdbc:postgresql:") else "merge")
    staging = f"{table}_staging"
    checked = reject_duplicate_keys(df, keys)
    checked.write.mode("overwrite").option("batchsize", batch_size).jdbc(url, staging, properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(upsert_statement(dialect, table, staging, df.columns, keys))
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
