import datetime as dt
import os

from pyspark.sql import functions as F

from riskpanel.plans import ingest as I
from riskpanel.sources.tables import SCHEMAS
from tests.frames import assert_same

UTC = dt.timezone.utc


def row(id_aluno, ano, loaded_day, presenca="Presente", peso=1.0, label=True):
    # made-up delivery rows for the test
    return (id_aluno, ano, "3500001", "35", "35000001", "municipal", peso, label, presenca, 750.0,
            dt.datetime(2025, 3, loaded_day, tzinfo=UTC))


def test_batch_ingest_matches_sql(spark, odd, duck_odd, tmp_path):
    got = I.ingest_pupil_results(spark, odd, str(tmp_path / "ingest"))
    assert_same(got, duck_odd, I.INGEST_SQL, ["id_aluno"])
    quarantined = spark.read.parquet(str(tmp_path / "ingest" / "quarantine"))
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_quarantine_reasons_and_upsert_order(spark, tmp_path):
    rows = [row(1, 2024, 10), row(1, 2024, 20, peso=2.0), row(1, 2024, 20, peso=2.0),
            row(2, 2022, 10), row(3, 2024, 10, presenca=None), row(4, 2024, 10, peso=-1.0),
            row(5, 2024, 5, label=False)]
    df = spark.createDataFrame(rows, SCHEMAS["pupil_results"])
    first = I.ingest_deliveries(spark, df, str(tmp_path / "a"))
    assert sorted((r.id_aluno, r.peso_aluno) for r in first.collect()) == [(1, 2.0), (5, 1.0)]
    reasons = {r.id_aluno: r.reason for r in spark.read.parquet(str(tmp_path / "a" / "quarantine")).collect()}
    assert reasons == {2: "ano out of range", 3: "invalid presenca", 4: "negative peso_aluno"}
    late_old = spark.createDataFrame([row(1, 2024, 15, peso=9.0), row(5, 2024, 25, label=True)],
                                     SCHEMAS["pupil_results"])
    merged = I.ingest_deliveries(spark, late_old, str(tmp_path / "b"), existing=first)
    got = {r.id_aluno: (r.peso_aluno, r.alfabetizado) for r in merged.collect()}
    assert got == {1: (2.0, True), 5: (1.0, True)}


def test_stream_equals_batch_and_survives_restart(spark, sf0001, tmp_path):
    source = str(tmp_path / "deliveries")
    raw = spark.read.schema(SCHEMAS["pupil_results"]).parquet(os.path.join(sf0001, "pupil_results.parquet"))
    # split the deliveries into several files, newest loads first, to stream them out of order
    raw.withColumn("_part", F.pmod(F.hash("id_aluno", "carregado_em"), F.lit(5))).repartition(5, "_part") \
        .drop("_part").write.parquet(source)
    out = str(tmp_path / "stream")
    first = I.start_ingest(spark, source, f"{out}/current", f"{out}/quarantine", f"{out}/checkpoint", 2)
    first.awaitTermination()
    # restart from the saved progress: nothing is applied twice
    second = I.start_ingest(spark, source, f"{out}/current", f"{out}/quarantine", f"{out}/checkpoint", 2)
    second.awaitTermination()
    streamed = I.read_current(spark, f"{out}/current")
    batch = I.ingest_deliveries(spark, raw, str(tmp_path / "batch"))
    assert sorted(streamed.collect()) == sorted(batch.collect())
