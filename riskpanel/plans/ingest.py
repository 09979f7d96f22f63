"""Ingest jobs: raw deliveries into the clean current-record table (batch and stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators.merge import merge_records
from riskpanel.operators.pupils import LOADED_AT, split_valid, upsert_current
from riskpanel.session import run_folder
from riskpanel.sources.tables import SCHEMAS, read_table, table_path
from riskpanel.sources.versions import write_version
from riskpanel.streaming.ingest import read_current, start_ingest


def ingest_deliveries(spark: SparkSession, deliveries: DataFrame, out_dir: str,
                      existing: DataFrame | None = None) -> DataFrame:
    """Validate a delivery, write its quarantine, merge it into ``existing`` and write the
    current-record table under ``out_dir``; returns the written table."""
    good, bad = split_valid(deliveries)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    upsert_current(existing, good).write.mode("overwrite").parquet(f"{out_dir}/current")
    return spark.read.schema(SCHEMAS["pupil_results"]).parquet(f"{out_dir}/current")


def ingest_pupil_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all pupil deliveries into a validated current-record table."""
    return ingest_deliveries(spark, read_table(spark, data_dir, "pupil_results"),
                             out_dir or run_folder(spark, "ingest"))


def stream_pupil_results(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Stream the pupil deliveries into the current-record table and return the result."""
    out = out_dir or run_folder(spark, "stream")
    query = start_ingest(spark, table_path(data_dir, "pupil_results"), f"{out}/current", f"{out}/quarantine",
                         f"{out}/checkpoint", files_per_batch)
    query.awaitTermination()
    current = read_current(spark, f"{out}/current")
    if current is None:
        return spark.createDataFrame([], SCHEMAS["pupil_results"])
    return current


def merge_delivery(spark: SparkSession, delivery: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Merge the delivery called ``name`` into the table of earlier ones and say what it changed.

    ``out_dir`` holds the bucketed table (``records``) and the rejected rows of every delivery with
    their reasons (``quarantine``, divided by delivery). A delivery merged again under its name
    replaces its own rejected rows only.
    """
    good, bad = split_valid(delivery)
    write_version(bad.withColumn("delivery", F.lit(name)), f"{out_dir}/quarantine", "delivery", [name])
    return merge_records(spark, good, f"{out_dir}/records")


def merge_pupil_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         loaded_before: str = "2025-04-01 00:00:00+00:00") -> DataFrame:
    """Write the records loaded before a date, merge all later ones into them, and return every
    pupil's current record with the change that the later delivery made."""
    out = out_dir or run_folder(spark, "records")
    records = read_table(spark, data_dir, "pupil_results")
    earlier = F.coalesce(F.col(LOADED_AT) < F.lit(loaded_before).cast("timestamp"), F.lit(False))
    merge_delivery(spark, records.where(earlier), out, "earlier")
    return merge_delivery(spark, records.where(~earlier), out, "later")


INGEST_SQL = """
select * exclude (_pos) from (
  select *, row_number() over (partition by id_aluno order by carregado_em desc) as _pos
  from pupil_results
  where id_aluno is not null and ano is not null and carregado_em is not null and ano in (2023, 2024)
    and (peso_aluno is null or peso_aluno >= 0) and presenca in ('Presente', 'Ausente'))
where _pos = 1
"""

MERGE_SQL = f"""
with good as (
  select * from pupil_results
  where id_aluno is not null and ano is not null and carregado_em is not null and ano in (2023, 2024)
    and (peso_aluno is null or peso_aluno >= 0) and presenca in ('Presente', 'Ausente')),
earlier as (select id_aluno, max(carregado_em) as stored from good
            where carregado_em < timestamptz '2025-04-01 00:00:00+00' group by id_aluno)
select c.*, case when e.id_aluno is null then 'inserted' when c.carregado_em > e.stored then 'updated'
            else 'kept' end as change
from ({INGEST_SQL}) c left join earlier e using (id_aluno)
"""
