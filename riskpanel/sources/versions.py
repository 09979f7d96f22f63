"""Parquet tables whose parts are replaced whole or not at all.

A write puts its rows into a new folder ``version=<name>`` of the table, divided by one
part column (a year, a bucket), and then adds one small file to ``_commits`` that says which
parts now come from there. Readers follow the commits, so they see the old or the new rows
of a part and nothing in between, and a write that stopped midway is never seen. Writes do
not delete anything: folders of replaced versions serve readers that started earlier, and
are left to the storage's own rules for old files.

One job at a time may write to a table. ``version`` is a reserved column name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"
COMMIT_SCHEMA = ("number long, version string, part string, replaced array<string>, schema string, "
                 "properties map<string,string>")


@dataclass(frozen=True)
class Commit:
    """One finished write; ``replaced`` lists its parts, or is None where it replaced the whole table."""

    number: int
    version: str
    part: str
    replaced: list[str] | None
    schema: str
    properties: dict[str, str]


def commits(spark: SparkSession, path: str) -> list[Commit]:
    """Commits that still matter, oldest first: the last replacement of the whole table and all after it."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/_commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    found = sorted((Commit(*r) for r in rows), key=lambda c: c.number)
    whole = [i for i, c in enumerate(found) if c.replaced is None]
    return found[whole[-1]:] if whole else found


def write_version(rows: DataFrame, path: str, part: str, replaced: Sequence | None = None,
                  properties: dict[str, str] | None = None) -> str:
    """Replace the parts ``replaced`` of the table by ``rows`` (None: the whole table); return the version.

    A part that is listed but has no rows becomes empty. Rows must not lie in other parts.
    """
    spark = rows.sparkSession
    earlier = commits(spark, path)
    number = earlier[-1].number + 1 if earlier else 0
    version = f"v{number}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(part).parquet(f"{path}/{VERSION}={version}")
    parts = None if replaced is None else [str(p) for p in replaced]
    commit = (number, version, part, parts, rows.schema.json(), properties or {})
    spark.createDataFrame([commit], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_commits")
    return version


def read_versions(spark: SparkSession, path: str, keep_version: bool = False) -> DataFrame | None:
    """The table as of its last commit, with the column types it was written with; None if it has no commit.

    The choice of versions is a filter on folder names, so replaced files are not read.
    """
    live = commits(spark, path)
    if not live:
        return None
    columns = T.StructType.fromJson(json.loads(live[-1].schema))
    part = F.col(live[-1].part)
    chosen: list[Column] = []
    folders: list[str] = []
    later: set[str] = set()
    for commit in reversed(live):
        here = F.col(VERSION) == commit.version
        if commit.replaced is None:
            own = here & (part.isNull() | ~part.cast("string").isin(sorted(later))) if later else here
        else:
            current = sorted(set(commit.replaced) - later)
            later |= set(current)
            if not current:
                continue
            own = here & part.cast("string").isin(current)
        chosen.append(own)
        folders.append(f"{path}/{VERSION}={commit.version}")
    condition = chosen[0]
    for own in chosen[1:]:
        condition = condition | own
    schema = T.StructType(list(columns.fields)).add(VERSION, T.StringType())
    table = spark.read.schema(schema).option("basePath", path).parquet(*folders).where(condition)
    return table.select(*columns.names, *([VERSION] if keep_version else []))
