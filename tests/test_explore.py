import pytest
from pyspark.sql import functions as F

from riskpanel.operators import profile
from riskpanel.plans import explore as X
from tests.frames import assert_same

CASES = [
    ("network_value_counts", X.NETWORK_VALUE_COUNTS_SQL, ["rede"]),
    ("weighted_rate_by_state", X.WEIGHTED_RATE_BY_STATE_SQL, ["ano", "sigla_uf"]),
    ("distinct_schools_per_year", X.DISTINCT_SCHOOLS_SQL, ["ano"]),
    ("municipal_rollup", X.MUNICIPAL_ROLLUP_SQL, ["ano", "id_municipio"]),
    ("spearman_screen", X.SPEARMAN_SCREEN_SQL, ["feature"]),
    ("quintile_bin_means", X.QUINTILE_BIN_MEANS_SQL, ["bin"]),
    ("fixed_bin_means", X.FIXED_BIN_MEANS_SQL, ["bin"]),
    ("gap_histogram", X.GAP_HISTOGRAM_SQL, ["bin"]),
    ("share_meeting_target", X.SHARE_MEETING_TARGET_SQL, ["n"]),
    ("municipal_profile_2024", X.MUNICIPAL_PROFILE_2024_SQL, ["id_municipio"]),
    ("panel_join_coverage", X.PANEL_JOIN_COVERAGE_SQL, ["ano", "enrichment"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_explore_matches_reference_sql(spark, request, which, name, sql, keys):
    data_dir = request.getfixturevalue(which)
    con = request.getfixturevalue("duck_sf001" if which == "sf001" else "duck_odd")
    assert_same(getattr(X, name)(spark, data_dir), con, sql, keys, rel=1e-9, abs_tol=1e-9)


def test_column_profile(spark, sf001, duck_sf001):
    got = {r.column_name: r for r in X.column_profile(spark, sf001).collect()}
    assert len(got) == 40
    assert got["id_aluno"].data_type == "bigint" and got["id_aluno"].pct_null == 0.0
    assert got["alfabetizado"].data_type == "boolean"
    panel = duck_sf001.execute(f"select * from ({X.PANEL_SQL})").df()
    for c in ["id_escola", "rede", "peso_aluno", "idhm", "populacao", "alunos_avaliados_escola"]:
        assert got[c].n_distinct == panel[c].nunique(dropna=True), c
        assert got[c].pct_null == round(100 * panel[c].isna().mean(), 2), c


def test_histogram_golden(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4]], "x double")
    assert [r.n for r in profile.histogram(df, "x", 4).collect()] == [1, 1, 1, 2]
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [r.n for r in profile.histogram(same, "x", 3).collect()] == [2, 0, 0]


def test_fixed_bins_golden(spark):
    df = spark.createDataFrame([(float(x), 1.0) for x in [0, .25, .26, .75, 1, 1.1]] + [(None, 1.0)],
                               "v double, t double")
    rows = profile.fixed_bin_means(df, "v", [-0.01, .25, .75, 1], ["a", "b", "c"], "t").collect()
    assert [r.n for r in rows] == [2, 2, 1]


def test_quintile_edges_golden_and_repeats(spark):
    df = spark.createDataFrame([(float(x), 1.0) for x in [1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "v double, t double")
    rows = profile.quantile_bin_means(df, "v", "t").collect()
    assert [r.lo for r in rows] + [rows[-1].hi] == [1, 2, 4, 6, 8, 10]
    assert [r.n for r in rows] == [3, 2, 2, 2, 2]
    flat = spark.createDataFrame([(1.0, 1.0)] * 5 + [(2.0, 1.0)], "v double, t double")
    with pytest.raises(profile.RepeatedEdgesError):
        profile.quantile_bin_means(flat, "v", "t")


def test_weighted_rate_equal_weights_is_plain_share(spark):
    df = spark.createDataFrame([(True, 2.0), (False, 2.0), (True, 2.0), (None, 2.0), (True, None)],
                               "alfabetizado boolean, peso_aluno double")
    r = profile.weighted_rate_by(df.withColumn("k", F.lit(1)), ["k"]).first()
    assert r.n == 3 and r.rate == pytest.approx(2 / 3)


def test_approx_queries_within_bounds(spark, sf001, duck_sf001):
    exact = dict(duck_sf001.execute(
        "select ano, count(distinct id_aluno) from pupil_results group by ano").fetchall())
    for r in X.approx_distinct_counts(spark, sf001).collect():
        assert abs(r.approx_pupils - exact[r.ano]) <= 0.02 * exact[r.ano]
    edges = X.approx_quintile_edges(spark, sf001).collect()
    assert [e.q for e in edges] == [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    assert all(a.edge <= b.edge for a, b in zip(edges, edges[1:]))
