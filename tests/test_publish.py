from riskpanel.plans import assemble as A
from riskpanel.plans.publish import publish_catalog_tables
from riskpanel.sources.catalog import replace_table
from riskpanel.sources.tables import read_table
from riskpanel.spec import PANEL_COLUMNS


def test_feature_table_and_exports_are_replaced_by_a_second_run(spark, sf0001, tmp_path):
    out, database = str(tmp_path / "published"), "publish_test"
    spark.sql(f"create database if not exists {database}")
    stale = spark.createDataFrame([(1, 2019, "x")], "id_aluno long, ano long, old_column string")
    replace_table(stale, f"{database}.feature_table", str(tmp_path / "old"), "ano")
    first = publish_catalog_tables(spark, sf0001, out, database).collect()
    second = publish_catalog_tables(spark, sf0001, out, database).collect()
    assert first == second
    counts = {r.table_name: (r.n_rows, r.n_columns) for r in first}
    expected = A.feature_panel(spark, sf0001).cache()
    named, exported = spark.table(f"{database}.feature_table"), spark.read.parquet(f"{out}/exports/feature_table")
    assert exported.dtypes == expected.dtypes and sorted(named.dtypes) == sorted(expected.dtypes)
    rows = sorted(map(str, expected.collect()))
    assert sorted(map(str, named.select(*PANEL_COLUMNS).collect())) == sorted(map(str, exported.collect())) == rows
    assert counts["feature_table"] == (len(rows), len(PANEL_COLUMNS))
    for name in ("outcome_history", "target_results", "municipalities"):
        raw = read_table(spark, sf0001, name)
        assert counts[name] == (raw.count(), len(raw.columns))
    assert counts["literacy_targets"] == (A.latest_targets(read_table(spark, sf0001, "literacy_targets")).count(), 10)
    left = {t.tableName for t in spark.sql(f"show tables in {database}").collect()}
    assert len(left) == 11 and "feature_table" in left
