"""Tables of a relational time-series store reached over JDBC.

A batch of rows is written in parallel to a staging table of its own; then one ``INSERT ...
ON CONFLICT (key)`` statement (PostgreSQL syntax) merges it into the target inside the
database, so the rows never pass through Spark's driver.  A failed write leaves rows in staging
only, and a repeated batch leaves the target unchanged.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sensorlake.sinks.raw import with_retries


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def upsert_statement(target: str, staging: str, columns: list[str], key: list[str]) -> str:
    cols = ", ".join(_quote(c) for c in columns)
    updates = ", ".join(f"{_quote(c)} = EXCLUDED.{_quote(c)}" for c in columns if c not in key)
    conflict = ", ".join(_quote(c) for c in key)
    action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
    return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON CONFLICT ({conflict}) {action}"


@dataclass
class JdbcTable:
    """A table with a primary key.  ``properties`` hold the user, password and driver."""

    url: str
    table: str
    key: list[str]
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 200
    retries: int = 5

    def upsert(self, updates: DataFrame, writer: str = "") -> None:
        """Insert or update rows that hold each key once; a column ``batch_id`` is not stored.

        Every row is complete, so a repeated batch of any ``writer`` changes nothing.
        """
        rows, staging = updates.drop("batch_id"), f"{self.table}_{uuid.uuid4().hex[:12]}"
        properties = {"batchsize": str(self.batch_size), **self.properties}
        with_retries(lambda: rows.write.jdbc(self.url, staging, mode="overwrite", properties=properties), self.retries)
        try:
            with_retries(lambda: self._execute(rows.sparkSession, upsert_statement(self.table, staging, rows.columns, self.key)), self.retries)
        finally:
            self._execute(rows.sparkSession, f"DROP TABLE {staging}")

    def _execute(self, spark: SparkSession, statement: str) -> None:
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()
