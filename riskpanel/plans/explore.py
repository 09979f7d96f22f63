"""Exploratory jobs over the panel and the upstream target results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import profile
from riskpanel.operators.context import against_context
from riskpanel.operators.pupils import present_pupils as _present
from riskpanel.plans.assemble import FEATURE_PANEL_SQL, PRESENT_PUPILS_SQL, feature_panel
from riskpanel.sources.tables import read_table
from riskpanel.spec import NUMERIC

GROUP_FEATURES = [c for c in NUMERIC if c != "alunos_avaliados_escola"]
PROFILE_ATTRIBUTES = ["idhm", "renda_pc", "prop_pobreza_criancas", "taxa_analfabetismo_15_mais",
                      "ideb_ai_publica_anterior", "pct_internet", "pct_escolas_urbanas",
                      "pib_per_capita_ano_anterior"]
# Internet-coverage bins: right-closed edges and their labels.
INTERNET_EDGES = [-0.01, 0.25, 0.75, 1.0]
INTERNET_LABELS = ["low", "mid", "high"]


def _present_panel_years(spark, data_dir):
    return _present(read_table(spark, data_dir, "pupil_results"), (2023, 2024))


def municipal_rollup_of(panel: DataFrame) -> DataFrame:
    return profile.group_rollup(panel, GROUP_FEATURES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, percent NULL and distinct count of every panel column."""
    return profile.column_profile(feature_panel(spark, data_dir))


def network_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each stored network value among panel rows."""
    return profile.value_counts(_present_panel_years(spark, data_dir), "rede")


def weighted_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted literacy rate per year and state."""
    present = _present(read_table(spark, data_dir, "pupil_results"))
    return profile.weighted_rate_by_state(present)


def distinct_schools_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct schools and municipalities per year and overall."""
    return profile.distinct_per_period(_present(read_table(spark, data_dir, "pupil_results")))


def municipal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel at (year, municipality) grain: pupils, weighted rate, municipal features."""
    return municipal_rollup_of(feature_panel(spark, data_dir))


def spearman_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of each municipal feature with the 2024 municipal rate."""
    groups = municipal_rollup(spark, data_dir).where(F.col("ano") == 2024)
    return profile.rank_screen(groups, GROUP_FEATURES)


def quintile_bin_means(spark: SparkSession, data_dir: str, feature: str = "idhm") -> DataFrame:
    """Mean 2024 municipal rate per quintile of a municipal feature."""
    groups = municipal_rollup(spark, data_dir).where(F.col("ano") == 2024)
    return profile.quantile_bin_means(groups, feature)


def fixed_bin_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2024 municipal rate in low, mid and high internet coverage."""
    groups = municipal_rollup(spark, data_dir).where(F.col("ano") == 2024)
    return profile.fixed_bin_means(groups, "pct_internet", INTERNET_EDGES, INTERNET_LABELS)


def _municipal_gaps(spark, data_dir):
    results = read_table(spark, data_dir, "target_results")
    return results.where((F.col("nivel") == "municipio") & (F.col("ano") == 2024))


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the municipal gap to the 2030 target, 60 bins."""
    return profile.histogram(_municipal_gaps(spark, data_dir), "gap_para_meta_2030", 60)


def share_meeting_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of municipalities whose upstream gap to the 2030 target is at most 0."""
    return profile.share_at_most(_municipal_gaps(spark, data_dir), "gap_para_meta_2030", 0.0)


def municipal_profile_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 2024 profile row per municipality: context attributes, rate and region."""
    panel = feature_panel(spark, data_dir).where(F.col("ano") == 2024)
    out = profile.group_profile(panel, PROFILE_ATTRIBUTES + ["regiao"], rate_name="taxa_2024")
    return out.select("id_municipio", *PROFILE_ATTRIBUTES, "taxa_2024", "regiao")


def state_performance_vs_context(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Weighted literacy rate of each state against what its pupils' context predicts.

    The expectation comes from a linear model of the other states' pupils, so a state that
    does better than its context is not part of its own yardstick.
    """
    needed = ["alfabetizado", "peso_aluno", "sigla_uf"]
    rows = feature_panel(spark, data_dir).where(F.col("ano") == year).dropna(subset=needed)
    compared = against_context(rows, NUMERIC, "rede", "sigla_uf", "alfabetizado", "peso_aluno")
    gap = 100 * (F.col("observed") - F.col("expected"))
    return (compared.select("sigla_uf", "n", F.col("observed").alias("taxa_observada"),
                            F.col("expected").alias("taxa_esperada"), gap.alias("diferenca_pontos"))
            .orderBy(F.col("diferenca_pontos").desc_nulls_last(), "sigla_uf"))


def approx_quintile_edges(spark: SparkSession, data_dir: str, feature: str = "idhm",
                          accuracy: int = 10_000) -> DataFrame:
    """Quintile edges of a feature over 2024 pupils from a quantile sketch (rank error
    about n / accuracy); the end edges are the exact minimum and maximum."""
    values = feature_panel(spark, data_dir).where((F.col("ano") == 2024) & F.col(feature).isNotNull())
    probs = [0.2, 0.4, 0.6, 0.8]
    agg = values.agg(F.min(feature).alias("e0"), F.percentile_approx(feature, probs, accuracy).alias("inner"),
                     F.max(feature).alias("e5"))
    stacked = ", ".join([f"0.0D, e0"] + [f"{p}D, inner[{i}]" for i, p in enumerate(probs)] + ["1.0D, e5"])
    return agg.selectExpr(f"stack(6, {stacked}) as (q, edge)")


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct schools and pupils per year over all deliveries (HyperLogLog++)."""
    rows = read_table(spark, data_dir, "pupil_results")
    return rows.groupBy("ano").agg(F.approx_count_distinct("id_escola", rsd).alias("approx_schools"),
                                   F.approx_count_distinct("id_aluno", rsd).alias("approx_pupils"))


def approx_weighted_rate_by_state(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                  seed: int = 42) -> DataFrame:
    """Weighted rate per (year, state) from a seeded Bernoulli sample of pupils."""
    present = _present(read_table(spark, data_dir, "pupil_results"))
    sample = profile.hashed_bernoulli(present, "id_aluno", fraction, seed)
    out = profile.weighted_rate_by_state(sample)
    return out.select("ano", "sigla_uf", F.col("n").alias("n_sampled"), F.col("rate").alias("rate_approx"))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory profile in one run: the panel is built once and cached, then every
    profile table is computed from it. Returns one long table of (section, key, value)."""
    panel = feature_panel(spark, data_dir).persist()
    groups = municipal_rollup_of(panel).persist()
    g24 = groups.where(F.col("ano") == 2024)
    sections = [
        profile.column_profile(panel).select(F.lit("column_pct_null").alias("section"),
                                             F.col("column_name").alias("key"), F.col("pct_null").alias("value")),
        panel.groupBy().agg(F.avg(F.col("alfabetizado").cast("double")).alias("value"))
             .select(F.lit("class_balance").alias("section"), F.lit("positive_share").alias("key"), "value"),
        profile.weighted_rate_by(panel, ["ano"]).select(F.lit("weighted_rate_by_year").alias("section"),
                                                        F.col("ano").cast("string").alias("key"), F.col("rate").alias("value")),
        profile.weighted_rate_by(panel, ["rede"]).select(F.lit("weighted_rate_by_network").alias("section"),
                                                         F.col("rede").alias("key"), F.col("rate").alias("value")),
        profile.weighted_rate_by(panel, ["regiao"]).select(F.lit("weighted_rate_by_region").alias("section"),
                                                           F.col("regiao").alias("key"), F.col("rate").alias("value")),
        profile.rank_screen(g24, GROUP_FEATURES).select(F.lit("spearman_screen").alias("section"),
                                                        F.col("feature").alias("key"), F.col("rho").alias("value")),
        profile.fixed_bin_means(g24, "pct_internet", INTERNET_EDGES, INTERNET_LABELS).select(
            F.lit("internet_bin_mean_rate").alias("section"), F.col("label").alias("key"), F.col("mean_taxa").alias("value")),
        profile.share_at_most(_municipal_gaps(spark, data_dir), "gap_para_meta_2030").select(
            F.lit("share_meeting_2030_target").alias("section"), F.lit("share").alias("key"), F.col("share").alias("value")),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


# Reference SQL (DuckDB) for the exploratory jobs.

PANEL_SQL = FEATURE_PANEL_SQL
PRESENT_PANEL_YEARS_SQL = f"select * from ({PRESENT_PUPILS_SQL}) where ano in (2023, 2024)"

_STATE_CASE = """case codigo_uf
    when '11' then 'RO' when '12' then 'AC' when '13' then 'AM' when '14' then 'RR'
    when '15' then 'PA' when '16' then 'AP' when '17' then 'TO' when '21' then 'MA'
    when '22' then 'PI' when '23' then 'CE' when '24' then 'RN' when '25' then 'PB'
    when '26' then 'PE' when '27' then 'AL' when '28' then 'SE' when '29' then 'BA'
    when '31' then 'MG' when '32' then 'ES' when '33' then 'RJ' when '35' then 'SP'
    when '41' then 'PR' when '42' then 'SC' when '43' then 'RS' when '50' then 'MS'
    when '51' then 'MT' when '52' then 'GO' when '53' then 'DF' end"""

NETWORK_VALUE_COUNTS_SQL = f"""
select rede, count(*) as n, count(*) / sum(count(*)) over () as share
from ({PRESENT_PANEL_YEARS_SQL}) group by rede
"""

WEIGHTED_RATE_BY_STATE_SQL = f"""
select ano, sigla_uf, count(*) as n, sum(peso_aluno) as weight_sum,
  case when sum(peso_aluno) = 0 then null else sum(peso_aluno * alfabetizado::int) / sum(peso_aluno) end as rate
from (select *, {_STATE_CASE} as sigla_uf from ({PRESENT_PUPILS_SQL})
      where peso_aluno is not null and alfabetizado is not null)
where sigla_uf is not null group by ano, sigla_uf
"""

DISTINCT_SCHOOLS_SQL = f"""
select ano, count(distinct id_escola) as n_schools, count(distinct id_municipio) as n_municipalities,
  count(*) as n_pupils
from ({PRESENT_PUPILS_SQL}) group by rollup (ano)
"""

_FEATURE_MINS = ", ".join(f"min({c}) as {c}" for c in GROUP_FEATURES)

MUNICIPAL_ROLLUP_SQL = f"""
select ano, id_municipio, count(*) as n_alunos,
  case when sum(peso_aluno) filter (where peso_aluno is not null and alfabetizado is not null) = 0 then null
       else sum(peso_aluno * alfabetizado::int) filter (where peso_aluno is not null and alfabetizado is not null)
          / sum(peso_aluno) filter (where peso_aluno is not null and alfabetizado is not null) end as taxa,
  {_FEATURE_MINS}
from ({FEATURE_PANEL_SQL}) group by ano, id_municipio
"""

_SCREEN_UNION = " union all ".join(
    f"select '{c}' as feature, {c}::double as x, taxa as y from g" for c in GROUP_FEATURES)

SPEARMAN_SCREEN_SQL = f"""
with g as (select * from ({MUNICIPAL_ROLLUP_SQL}) where ano = 2024),
l as (select * from ({_SCREEN_UNION}) where x is not null and y is not null),
k as (select feature,
        rank() over (partition by feature order by x) + (count(*) over (partition by feature, x) - 1) / 2.0 as rx,
        rank() over (partition by feature order by y) + (count(*) over (partition by feature, y) - 1) / 2.0 as ry
      from l),
r as (select feature, count(*) as n_pairs,
        case when count(*) < 2 or stddev_pop(rx) = 0 or stddev_pop(ry) = 0 then null
             else covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) end as rho
      from k group by feature),
f as (select unnest([{", ".join(f"'{c}'" for c in GROUP_FEATURES)}]) as feature)
select f.feature, r.rho, coalesce(r.n_pairs, 0)::bigint as n_pairs from f left join r using (feature)
"""

QUINTILE_BIN_MEANS_SQL = f"""
with g as (select * from ({MUNICIPAL_ROLLUP_SQL}) where ano = 2024 and idhm is not null),
e as (select quantile_cont(idhm, [0, 0.2, 0.4, 0.6, 0.8, 1.0]) as q from g),
b as (select g.*, (case when idhm > e.q[2] then 1 else 0 end + case when idhm > e.q[3] then 1 else 0 end
                  + case when idhm > e.q[4] then 1 else 0 end + case when idhm > e.q[5] then 1 else 0 end) as bin
      from g, e),
bins as (select i::int as bin, e.q[i + 1] as lo, e.q[i + 2] as hi from range(5) t(i), e)
select bins.bin, bins.lo, bins.hi, count(b.bin)::bigint as n, avg(b.taxa) as mean_taxa
from bins left join b on b.bin = bins.bin group by bins.bin, bins.lo, bins.hi
"""

FIXED_BIN_MEANS_SQL = f"""
with g as (select * from ({MUNICIPAL_ROLLUP_SQL}) where ano = 2024 and pct_internet > -0.01 and pct_internet <= 1),
b as (select *, case when pct_internet <= 0.25 then 0 when pct_internet <= 0.75 then 1 else 2 end as bin from g),
bins as (select * from (values (0, 'low'), (1, 'mid'), (2, 'high')) t(bin, label))
select bins.bin::int as bin, bins.label, count(b.bin)::bigint as n, avg(b.taxa) as mean_taxa
from bins left join b on b.bin = bins.bin group by bins.bin, bins.label
"""

_MUNI_GAPS = ("select gap_para_meta_2030 as x from target_results "
              "where nivel = 'municipio' and ano = 2024 and gap_para_meta_2030 is not null")

GAP_HISTOGRAM_SQL = f"""
with v as ({_MUNI_GAPS}),
m as (select min(x) as lo, max(x) as hi, (max(x) - min(x)) / 60 as w from v),
g as (select case when m.w = 0 then 0 else least(greatest(
        case when x < m.lo + floor((x - m.lo) / m.w) * m.w then floor((x - m.lo) / m.w) - 1
             when floor((x - m.lo) / m.w) < 59 and x >= m.lo + (floor((x - m.lo) / m.w) + 1) * m.w
               then floor((x - m.lo) / m.w) + 1
             else floor((x - m.lo) / m.w) end, 0), 59) end as bin from v, m),
bins as (select i::int as bin, m.lo + i * m.w as bin_lo, m.lo + (i + 1) * m.w as bin_hi from range(60) t(i), m)
select bins.bin, bins.bin_lo, bins.bin_hi, count(g.bin)::bigint as n
from bins left join g on g.bin = bins.bin group by bins.bin, bins.bin_lo, bins.bin_hi
"""

SHARE_MEETING_TARGET_SQL = f"""
select count(*)::bigint as n, count(*) filter (where x <= 0)::bigint as n_met,
  case when count(*) = 0 then null else (count(*) filter (where x <= 0)) / count(*) end as share
from ({_MUNI_GAPS})
"""

MUNICIPAL_PROFILE_2024_SQL = f"""
select id_municipio, {", ".join(f"min({c}) as {c}" for c in PROFILE_ATTRIBUTES)},
  avg(alfabetizado::double) as taxa_2024, min(regiao) as regiao
from ({FEATURE_PANEL_SQL}) where ano = 2024 group by id_municipio
"""


# Enrichments of the panel and the column that shows whether each one matched.
ENRICHMENT_MARKERS = [
    ("school_size", "alunos_avaliados_escola"),
    ("census_shares", "n_escolas_anos_iniciais"),
    ("population", "populacao"),
    ("lagged_gdp_per_capita", "pib_per_capita_ano_anterior"),
    ("atlas_2010", "idhm"),
    ("prior_edition_index", "ideb_ai_publica_anterior"),
    ("region", "regiao"),
    ("state", "sigla_uf"),
]


def panel_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and enrichment: panel rows, rows left unmatched (NULL marker) and the miss rate.

    One pass over the panel: every enrichment is a conditional count in the same aggregation.
    """
    panel = feature_panel(spark, data_dir)
    agg = panel.groupBy("ano").agg(F.count(F.lit(1)).alias("n_rows"),
                                   *[F.count_if(F.col(c).isNull()).alias(f"miss_{name}")
                                     for name, c in ENRICHMENT_MARKERS])
    pairs = ", ".join(f"'{name}', miss_{name}" for name, _ in ENRICHMENT_MARKERS)
    long = agg.selectExpr("ano", "n_rows", f"stack({len(ENRICHMENT_MARKERS)}, {pairs}) as (enrichment, n_missing)")
    return long.select("ano", "enrichment", "n_rows", "n_missing",
                       (F.col("n_missing") / F.col("n_rows")).alias("miss_rate"))


PANEL_JOIN_COVERAGE_SQL = f"""
with p as ({FEATURE_PANEL_SQL}),
l as ({" union all ".join(f"select ano, '{name}' as enrichment, {c} is null as miss from p" for name, c in ENRICHMENT_MARKERS)})
select ano, enrichment, count(*) as n_rows, count(*) filter (where miss) as n_missing,
  (count(*) filter (where miss)) / count(*) as miss_rate
from l group by ano, enrichment
"""
