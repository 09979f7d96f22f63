"""Named tables in the session's catalog: registering given files and replacing a table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskpanel.sources.tables import SCHEMAS, table_path


def register_tables(spark: SparkSession, data_dir: str, names: Sequence[str], database: str) -> None:
    """Register raw tables of ``data_dir`` under their own names, with their declared schemas.

    The tables are external: the catalog points to the files, and registering a name again
    only moves the pointer.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=table_path(data_dir, name), source="parquet",
                                  schema=SCHEMAS[name])


def replace_table(rows: DataFrame, name: str, folder: str, partition: str) -> DataFrame:
    """Store ``rows`` as the table ``name``, in place of any earlier one with its rows and columns.

    The rows are written to a new folder under ``folder`` as a table of another name, which then
    takes over the name. A run that stops while writing leaves the earlier table in place.
    """
    spark = rows.sparkSession
    key = uuid.uuid4().hex[:12]
    written = f"{name}_{key}"
    rows.write.format("parquet").partitionBy(partition).option("path", f"{folder}/{key}").saveAsTable(written)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {name}")
    return spark.table(name)
