import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskpanel.operators import panel as P
from riskpanel.operators.merge import merge_records, merged_records
from riskpanel.plans import ingest as I
from riskpanel.sources import versions as V
from riskpanel.sources.tables import SCHEMAS
from tests.frames import assert_same


def table(spark, rows):
    return spark.createDataFrame(rows, "k long, year long, x string")


def content(spark, path):
    return sorted(tuple(r) for r in V.read_versions(spark, path).collect())


def test_parts_are_replaced_one_by_one_and_as_a_whole(spark, tmp_path):
    path = str(tmp_path / "t")
    assert V.read_versions(spark, path) is None
    V.write_version(table(spark, [(1, 2023, "a"), (2, 2024, "b"), (3, None, "c")]), path, "year")
    V.write_version(table(spark, [(2, 2024, "new")]), path, "year", [2024])
    rows = {r.k: r.x for r in V.read_versions(spark, path).collect()}
    assert rows == {1: "a", 2: "new", 3: "c"}
    V.write_version(table(spark, []), path, "year", [2023])
    assert {r.k for r in V.read_versions(spark, path).collect()} == {2, 3}
    V.write_version(table(spark, [(9, 2025, "z")]), path, "year")
    assert content(spark, path) == [(9, 2025, "z")]
    assert dict(V.read_versions(spark, path).dtypes)["year"] == "bigint"


def test_a_write_that_stops_before_its_commit_is_never_seen(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    V.write_version(table(spark, [(1, 2024, "old"), (2, 2023, "old")]), path, "year")
    before = content(spark, path)
    fails = F.when(F.col("k") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("x"))
    new = table(spark, [(k, 2024, "new") for k in range(100)]).withColumn("x", fails)
    with pytest.raises(Exception, match="stopped"):
        V.write_version(new, path, "year", [2024])
    assert content(spark, path) == before
    # complete files without a commit, as after a stop between the two steps
    table(spark, [(5, 2024, "lost")]).write.partitionBy("year").parquet(f"{path}/version=v1-half")
    assert content(spark, path) == before
    V.write_version(table(spark, [(1, 2024, "new")]), path, "year", [2024])
    assert content(spark, path) == [(1, 2024, "new"), (2, 2023, "old")]


def test_reading_one_year_prunes_the_other_folders(spark, tmp_path):
    path = str(tmp_path / "t")
    V.write_version(table(spark, [(1, 2023, "a"), (2, 2024, "b")]), path, "year")
    V.write_version(table(spark, [(2, 2024, "new")]), path, "year", [2024])
    files = {r[0] for r in V.read_versions(spark, path).where("year = 2024").select(F.input_file_name()).collect()}
    assert len(files) == 1 and "year=2024" in files.pop()


def test_missing_panel_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        P.read_panel(spark, str(tmp_path / "none"))


def record(pupil, day, weight=1.0, presence="Presente"):
    # made-up delivery row for the test
    return (pupil, 2024, "3500001", "35", "35000001", "municipal", weight, True, presence, 750.0,
            dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc))


def delivery(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pupil_results"])


def changes(merged):
    return {r.id_aluno: (r.peso_aluno, r.change) for r in merged.collect()}


def test_merge_says_what_changed_and_keeps_every_quarantine(spark, tmp_path):
    out = str(tmp_path / "m")
    first = delivery(spark, [record(1, 10), record(2, 10), record(2, 10), record(3, 20), record(8, 1, -1.0)])
    second = delivery(spark, [record(1, 15, 2.0), record(3, 5, 9.0), record(4, 5), record(2, 25, 1.0, "?")])
    assert changes(I.merge_delivery(spark, first, out, "a")) == {k: (1.0, "inserted") for k in (1, 2, 3)}
    after = {1: (2.0, "updated"), 2: (1.0, "kept"), 3: (1.0, "kept"), 4: (1.0, "inserted")}
    assert changes(I.merge_delivery(spark, second, out, "b")) == after
    again = changes(I.merge_delivery(spark, second, out, "b"))
    assert again == {k: (w, "kept") for k, (w, _) in after.items()}
    rejected = V.read_versions(spark, f"{out}/quarantine")
    assert sorted((r.delivery, r.id_aluno, r.reason) for r in rejected.collect()) == [
        ("a", 8, "negative peso_aluno"), ("b", 2, "invalid presenca")]
    other = str(tmp_path / "n")
    I.merge_delivery(spark, second, other, "b")
    I.merge_delivery(spark, first, other, "a")
    assert sorted(merged_records(spark, f"{other}/records").collect()) == sorted(merged_records(spark, f"{out}/records").collect())


def test_merge_rewrites_only_touched_buckets_and_divides_a_grown_table_anew(spark, tmp_path):
    path = str(tmp_path / "r")
    merge_records(spark, delivery(spark, [record(i, 1) for i in range(80)]), path, rows_per_bucket=10)
    merged = merge_records(spark, delivery(spark, [record(7, 2, 5.0)]), path, rows_per_bucket=10)
    last = V.commits(spark, path)[-1]
    assert len(last.replaced) == 1 and last.properties == {"buckets": "8"}
    assert {k for k, v in changes(merged).items() if v[1] != "kept"} == {7} and merged.count() == 80
    grown = merge_records(spark, delivery(spark, [record(i, 3) for i in range(70, 300)]), path, rows_per_bucket=10)
    assert int(V.commits(spark, path)[-1].properties["buckets"]) > 16
    counts = {r.change: r["count"] for r in grown.groupBy("change").count().collect()}
    assert counts == {"kept": 70, "updated": 10, "inserted": 220}
    assert merge_records(spark, delivery(spark, []), path, rows_per_bucket=10).where("change <> 'kept'").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merged_delivery_matches_sql(spark, request, which):
    con = request.getfixturevalue("duck_sf001" if which == "sf001" else "duck_odd")
    assert_same(I.merge_pupil_delivery(spark, request.getfixturevalue(which)), con, I.MERGE_SQL, ["id_aluno"])


def test_a_merge_sorts_records_once(spark, capsys):
    from riskpanel.operators import merge
    rows = delivery(spark, [record(i, 1) for i in range(5)]).withColumn(merge.BUCKET, F.lit(0)).withColumn("_stored", F.lit(False))
    merge._resolve(rows, merge.UNIT, merge.LOADED_AT).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
