import pytest
from pyspark.sql import functions as F

from riskpanel.operators.joins import DuplicateKeyError, checked_dimension
from riskpanel.plans import assemble as A
from riskpanel.spec import PANEL_COLUMNS, FeatureSpec, LeakageError
from tests.frames import assert_same

CASES = [
    ("present_pupils", A.PRESENT_PUPILS_SQL, ["id_aluno"]),
    ("school_size_join", A.SCHOOL_SIZE_SQL, ["ano", "id_escola"]),
    ("municipal_census_shares", A.CENSUS_SHARES_SQL, ["ano", "id_municipio"]),
    ("lagged_gdp_per_capita", A.LAGGED_GDP_SQL, ["ano", "id_municipio"]),
    ("prior_edition_index", A.PRIOR_EDITION_SQL, ["ano", "id_municipio"]),
    ("decode_region_state", A.REGION_STATE_SQL, ["id_municipio", "codigo_uf"]),
    ("outcome_history_2023", A.OUTCOME_HISTORY_2023_SQL, ["id_municipio"]),
    ("municipality_labels", A.MUNICIPALITY_LABELS_SQL, ["id_municipio"]),
    ("load_typed_panel", A.TYPED_PANEL_SQL, ["id_aluno"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_assembly_matches_reference_sql(spark, request, which, name, sql, keys):
    data_dir = request.getfixturevalue(which)
    con = request.getfixturevalue("duck_sf001" if which == "sf001" else "duck_odd")
    assert_same(getattr(A, name)(spark, data_dir), con, sql, keys, rel=1e-6)


def test_feature_table_written_and_matches(spark, sf001, duck_sf001):
    panel = A.build_feature_table(spark, sf001)
    assert panel.columns == PANEL_COLUMNS
    assert_same(panel, duck_sf001, A.FEATURE_PANEL_SQL, ["id_aluno"], rel=1e-9)


def test_feature_table_keeps_one_row_per_present_pupil(spark, odd):
    panel = A.feature_panel(spark, odd)
    present = A.present_pupils(spark, odd).where(F.col("ano").isin(2023, 2024))
    assert panel.count() == present.count() == panel.select("id_aluno").distinct().count()


def test_refresh_year_is_idempotent_and_leaves_other_years(spark, sf001, tmp_path):
    path = str(tmp_path / "panel")
    A.build_feature_table(spark, sf001, out_path=path)
    before_2023 = sorted(spark.read.parquet(path).where("ano = 2023").collect())
    first = sorted(A.refresh_panel_year(spark, sf001, 2024, panel_path=path).collect())
    second = sorted(A.refresh_panel_year(spark, sf001, 2024, panel_path=path).collect())
    assert first == second
    assert sorted(spark.read.parquet(path).where("ano = 2023").collect()) == before_2023
    expected = A.feature_panel(spark, sf001).where("ano = 2024").count()
    assert len(first) == expected


def test_duplicate_dimension_keys_are_rejected(spark):
    dim = spark.createDataFrame([(2023, "1"), (2023, "1")], "ano long, id_municipio string")
    with pytest.raises(DuplicateKeyError):
        checked_dimension(dim, ["ano", "id_municipio"])


@pytest.mark.parametrize("bad", [
    FeatureSpec().with_extra_numeric("proficiencia"),
    FeatureSpec().with_extra_numeric("id_municipio"),
    FeatureSpec().with_extra_numeric("peso_aluno"),
    FeatureSpec().with_extra_numeric("taxa_municipal_2024", cohort=2024),
    FeatureSpec().with_extra_numeric("taxa_municipal_2023"),
    FeatureSpec().with_extra_numeric("alfabetizado"),
    FeatureSpec().with_extra_numeric("taxa_real_2024"),
])
def test_leaking_specifications_are_rejected(bad):
    with pytest.raises(LeakageError):
        bad.validate()


def test_feature_roles(spark, sf0001):
    roles = dict(A.feature_roles(spark, sf0001).collect())
    assert len(roles) == 40
    assert [c for c, r in roles.items() if r == "key"] == ["id_aluno", "ano", "id_municipio", "id_escola"]
    assert sum(r == "numeric" for r in roles.values()) == 31
    assert sorted(c for c, r in roles.items() if r == "categorical") == ["rede", "regiao", "sigla_uf"]


def test_export_decision_inputs(spark, sf001, duck_sf001, tmp_path):
    out = str(tmp_path / "exports")
    targets = A.export_decision_inputs(spark, sf001, out_dir=out)
    assert_same(targets, duck_sf001, A.LATEST_TARGETS_SQL, ["id_municipio", "rede"])
    n = targets.count()
    again = A.export_decision_inputs(spark, sf001, out_dir=out)
    assert again.count() == n
    assert spark.read.parquet(f"{out}/municipalities").count() == 60


def test_outcome_of_an_earlier_year_is_a_feature():
    FeatureSpec().with_extra_numeric("taxa_municipal_2023", cohort=2024).validate()


def test_rebuild_replaces_all_years_and_keeps_the_year_long(spark, tmp_path):
    from riskpanel.operators import panel as P
    columns = ", ".join(f"cast(null as double) as {c}" for c in P.PANEL_COLUMNS if c != "ano")
    path = str(tmp_path / "panel")
    for year in (2021, 2023):
        P.write_panel(spark.sql(f"select {year}L as ano, {columns}"), path)
    written = P.read_panel(spark, path)
    assert dict(written.dtypes)["ano"] == "bigint"
    assert [r.ano for r in written.collect()] == [2023]


def test_panel_keeps_resolved_pupils_in_parquet_files(spark, sf0001, monkeypatch):
    whole = A.feature_panel(spark, sf0001)
    monkeypatch.setattr(type(whole), "checkpoint", lambda df, eager=True: pytest.fail("whole rows were checkpointed"))
    assert A.feature_panel(spark, sf0001).count() == whole.count()
