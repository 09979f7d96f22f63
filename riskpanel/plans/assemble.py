"""Assembly jobs: from raw deliveries and dimensions to the feature panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.codes import display_label
from riskpanel.operators import dimensions as dims
from riskpanel.operators import panel as panel_ops
from riskpanel.operators.joins import left_enrich
from riskpanel.operators.pupils import present_pupils as _present
from riskpanel.session import run_folder
from riskpanel.sources.tables import read_table, read_tables
from riskpanel.spec import FeatureSpec, role_of


def present_pupils(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records of present pupils, without the score that defines the label."""
    return _present(read_table(spark, data_dir, "pupil_results"))


def school_size_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed present pupils per (year, school): the school-size feature."""
    units = _present(read_table(spark, data_dir, "pupil_results"), panel_ops.PANEL_YEARS)
    return dims.subgroup_sizes(units)


def municipal_census_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active early-grade schools per (year, municipality) with facility shares."""
    return dims.census_shares(read_table(spark, data_dir, "school_census"))


def lagged_gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP per capita of year G keyed to assessment year G + 1."""
    t = read_tables(spark, data_dir, "municipal_gdp", "municipal_population")
    return dims.lagged_gdp_per_capita(t["municipal_gdp"], t["municipal_population"])


def prior_edition_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public early-grade education index of the last edition before each year."""
    return dims.prior_edition_index(read_table(spark, data_dir, "edu_index"), panel_ops.PANEL_YEARS)


def decode_region_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and state decoded for every (municipality, state code) pair delivered."""
    pairs = read_table(spark, data_dir, "pupil_results").select("id_municipio", "codigo_uf").distinct()
    return panel_ops.decode_hierarchy(pairs)


def outcome_history_2023(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-year outcome per municipality from its best-ranked public network."""
    return dims.previous_outcome(read_table(spark, data_dir, "outcome_history"), 2023)


def municipality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label 'name (state)' per municipality."""
    m = read_table(spark, data_dir, "municipalities")
    return m.select("id_municipio", "nome", "sigla_uf", display_label("nome", "sigla_uf").alias("label"))


def panel_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, *panel_ops.PANEL_INPUTS)


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature panel as a lazy plan (not written)."""
    return panel_ops.assemble_panel(panel_tables(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the panel, write it partitioned by year, report the rows and return the table."""
    path = out_path or run_folder(spark, "panel")
    n = panel_ops.write_panel(feature_panel(spark, data_dir), path)
    print(f"feature panel written to {path}: {n} rows")
    return panel_ops.read_panel(spark, path)


def refresh_panel_year(spark: SparkSession, data_dir: str, year: int = 2024,
                       panel_path: str | None = None) -> DataFrame:
    """Rebuild one year of the panel and replace only that partition (idempotent).

    Without a ``panel_path`` a new panel table is built first, so the job can run on its
    own; with one, only its ``ano = year`` partition is replaced.
    """
    path = panel_path
    if path is None:
        path = run_folder(spark, "panel")
        panel_ops.write_panel(feature_panel(spark, data_dir), path)
    year_rows = panel_ops.assemble_panel(panel_tables(spark, data_dir), years=(year,))
    panel_ops.replace_year(year_rows, path, year)
    return panel_ops.read_panel(spark, path).where(F.col("ano") == year)


def load_typed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with float32 numeric features and an int8 label."""
    return panel_ops.typed_panel(feature_panel(spark, data_dir))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every panel column under the default, validated feature specification."""
    spec = FeatureSpec().validate()
    panel = panel_ops.assemble_panel(panel_tables(spark, data_dir), cut_lineage=False)  # only its columns count
    rows = [(c, role_of(c, spec)) for c in panel.columns]
    return spark.createDataFrame(rows, "column_name string, role string")


def latest_targets(targets: DataFrame) -> DataFrame:
    """Baseline rate and yearly targets per municipality and network in the latest snapshot."""
    return dims.latest_snapshot(targets).select(
        "id_municipio", "rede", F.col("taxa_alfabetizacao").alias("taxa_base"),
        *[f"meta_alfabetizacao_{y}" for y in range(2024, 2031)])


def export_decision_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the name directory and the latest targets snapshot as Parquet; return the targets."""
    out = out_dir or run_folder(spark, "decision-inputs")
    directory = read_table(spark, data_dir, "municipalities").select("id_municipio", "nome", "sigla_uf")
    targets = latest_targets(read_table(spark, data_dir, "literacy_targets"))
    directory.write.mode("overwrite").parquet(f"{out}/municipalities")
    targets.write.mode("overwrite").parquet(f"{out}/literacy_targets")
    return spark.read.parquet(f"{out}/literacy_targets")



# Reference SQL (DuckDB dialect, tables as views under their own names) stating what
# each assembly job returns; the tests compare the Spark jobs with these.

CURRENT_RECORDS_SQL = """
select * exclude (_pos) from (
  select *, row_number() over (partition by id_aluno order by carregado_em desc) as _pos
  from pupil_results) where _pos = 1
"""

PRESENT_PUPILS_SQL = f"""
select id_aluno, ano, id_municipio, codigo_uf, id_escola, rede, peso_aluno, alfabetizado
from ({CURRENT_RECORDS_SQL}) where presenca = 'Presente'
"""

SCHOOL_SIZE_SQL = f"""
select ano, id_escola, count(*) as alunos_avaliados_escola
from ({PRESENT_PUPILS_SQL}) where ano in (2023, 2024) and id_escola is not null
group by ano, id_escola
"""

CENSUS_SHARES_SQL = """
select ano, id_municipio,
  count(*) as n_escolas_anos_iniciais,
  avg(case when tipo_localizacao is null then null when tipo_localizacao = '1' then 1.0 else 0.0 end) as pct_escolas_urbanas,
  avg(greatest(coalesce(biblioteca, 0), coalesce(sala_leitura, 0))::double) as pct_biblioteca_ou_sala_leitura,
  avg(internet::double) as pct_internet,
  avg(internet_alunos::double) as pct_internet_alunos,
  avg(laboratorio_informatica::double) as pct_lab_informatica,
  avg(agua_potavel::double) as pct_agua_potavel,
  avg(esgoto_rede_publica::double) as pct_esgoto_rede_publica,
  avg(energia_rede_publica::double) as pct_energia_rede_publica,
  avg(quadra_esportes::double) as pct_quadra_esportes,
  avg(alimentacao::double) as pct_alimentacao,
  avg(quantidade_matricula_fundamental_anos_iniciais::double) as media_matriculas_ai_por_escola,
  avg(equipamento_computador::double) as pct_equipamento_computador
from school_census
where tipo_situacao_funcionamento = '1' and etapa_ensino_fundamental_anos_iniciais = 1
group by ano, id_municipio
"""

LAGGED_GDP_SQL = """
select g.ano + 1 as ano, g.id_municipio,
  case when p.populacao is null or p.populacao = 0 then null else g.pib / p.populacao end as pib_per_capita_ano_anterior
from municipal_gdp g left join municipal_population p on g.ano = p.ano and g.id_municipio = p.id_municipio
"""

PRIOR_EDITION_SQL = """
with idx as (
  select * from edu_index
  where ensino = 'fundamental' and anos_escolares = 'iniciais (1-5)' and rede = 'publica'),
ed as (
  select y.ano, (select max(ano) from idx where idx.ano < y.ano) as edition
  from (values (2023), (2024)) as y(ano))
select ed.ano::bigint as ano, idx.id_municipio, idx.ideb as ideb_ai_publica_anterior,
  idx.taxa_aprovacao as taxa_aprovacao_ai_anterior,
  idx.nota_saeb_lingua_portuguesa as nota_saeb_lp_ai_anterior
from ed join idx on idx.ano = ed.edition
"""

REGION_STATE_SQL = """
select id_municipio, codigo_uf,
  case substr(id_municipio, 1, 1) when '1' then 'Norte' when '2' then 'Nordeste'
    when '3' then 'Sudeste' when '4' then 'Sul' when '5' then 'Centro-Oeste' end as regiao,
  case codigo_uf
    when '11' then 'RO' when '12' then 'AC' when '13' then 'AM' when '14' then 'RR'
    when '15' then 'PA' when '16' then 'AP' when '17' then 'TO' when '21' then 'MA'
    when '22' then 'PI' when '23' then 'CE' when '24' then 'RN' when '25' then 'PB'
    when '26' then 'PE' when '27' then 'AL' when '28' then 'SE' when '29' then 'BA'
    when '31' then 'MG' when '32' then 'ES' when '33' then 'RJ' when '35' then 'SP'
    when '41' then 'PR' when '42' then 'SC' when '43' then 'RS' when '50' then 'MS'
    when '51' then 'MT' when '52' then 'GO' when '53' then 'DF' end as sigla_uf
from (select distinct id_municipio, codigo_uf from pupil_results)
"""

OUTCOME_HISTORY_2023_SQL = """
select id_municipio, rede, taxa_alfabetizacao as taxa_municipal_2023,
  media_portugues as media_portugues_2023
from (
  select *, row_number() over (partition by id_municipio order by
    case rede when 'Publica (Estadual e Municipal)' then 0 when 'Municipal' then 1
      when 'Estadual' then 2 end) as _pos
  from outcome_history
  where ano = 2023 and rede in ('Publica (Estadual e Municipal)', 'Municipal', 'Estadual'))
where _pos = 1
"""

MUNICIPALITY_LABELS_SQL = """
select id_municipio, nome, sigla_uf, nome || ' (' || sigla_uf || ')' as label from municipalities
"""

FEATURE_PANEL_SQL = f"""
with units as ({PRESENT_PUPILS_SQL}),
sizes as ({SCHOOL_SIZE_SQL}),
census as ({CENSUS_SHARES_SQL}),
gdp as ({LAGGED_GDP_SQL}),
idx as ({PRIOR_EDITION_SQL}),
codes as ({REGION_STATE_SQL})
select u.id_aluno, u.ano, u.id_municipio, u.id_escola, u.peso_aluno, u.alfabetizado, u.rede,
  c.regiao, c.sigla_uf, s.alunos_avaliados_escola,
  ce.n_escolas_anos_iniciais, ce.pct_escolas_urbanas, ce.pct_biblioteca_ou_sala_leitura,
  ce.pct_internet, ce.pct_internet_alunos, ce.pct_lab_informatica, ce.pct_agua_potavel,
  ce.pct_esgoto_rede_publica, ce.pct_energia_rede_publica, ce.pct_quadra_esportes,
  ce.pct_alimentacao, ce.media_matriculas_ai_por_escola, ce.pct_equipamento_computador,
  p.populacao, g.pib_per_capita_ano_anterior,
  a.idhm, a.idhm_e, a.idhm_l, a.idhm_r, a.indice_gini, a.renda_pc, a.prop_pobreza,
  a.prop_pobreza_criancas, a.taxa_analfabetismo_15_mais, a.taxa_criancas_fora_escola_6_14,
  a.expectativa_anos_estudo, a.taxa_agua_encanada,
  i.ideb_ai_publica_anterior, i.taxa_aprovacao_ai_anterior, i.nota_saeb_lp_ai_anterior
from units u
left join codes c on c.id_municipio = u.id_municipio and c.codigo_uf is not distinct from u.codigo_uf
left join sizes s on s.ano = u.ano and s.id_escola = u.id_escola
left join census ce on ce.ano = u.ano and ce.id_municipio = u.id_municipio
left join municipal_population p on p.ano = u.ano and p.id_municipio = u.id_municipio
left join gdp g on g.ano = u.ano and g.id_municipio = u.id_municipio
left join (select * from dev_atlas where ano = 2010) a on a.id_municipio = u.id_municipio
left join idx i on i.ano = u.ano and i.id_municipio = u.id_municipio
where u.ano in (2023, 2024)
"""

TYPED_PANEL_SQL = f"""
select id_aluno, ano, id_municipio, id_escola, peso_aluno, alfabetizado::tinyint as alfabetizado,
  rede, regiao, sigla_uf,
  columns(lambda c: c not in ('id_aluno', 'ano', 'id_municipio', 'id_escola', 'peso_aluno',
    'alfabetizado', 'rede', 'regiao', 'sigla_uf'))::float
from ({FEATURE_PANEL_SQL})
"""

LATEST_TARGETS_SQL = """
select id_municipio, rede, taxa_alfabetizacao as taxa_base,
  meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026,
  meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029,
  meta_alfabetizacao_2030
from literacy_targets where ano = (select max(ano) from literacy_targets)
"""

REFRESH_2024_SQL = f"select * from ({FEATURE_PANEL_SQL}) where ano = 2024"


def history_coverage_check(spark: SparkSession, data_dir: str, minimum: float = 0.90) -> DataFrame:
    """Share of 2024 present pupils whose municipality has a 2023 outcome; fails at or
    below ``minimum`` after reporting the counts."""
    from riskpanel.operators.decide import coverage_check
    cohort = _present(read_table(spark, data_dir, "pupil_results"), (2024,))
    history = dims.previous_outcome(read_table(spark, data_dir, "outcome_history"), 2023)
    enriched = left_enrich(cohort, history.select("id_municipio", "taxa_municipal_2023"), ["id_municipio"],
                           "previous outcome")
    return coverage_check(enriched, "taxa_municipal_2023", minimum)


HISTORY_COVERAGE_SQL = f"""
with c as (select p.id_aluno, h.taxa_municipal_2023 from ({PRESENT_PUPILS_SQL}) p
           left join ({OUTCOME_HISTORY_2023_SQL}) h using (id_municipio) where p.ano = 2024)
select count(*)::bigint as n_pupils, count(taxa_municipal_2023)::bigint as n_enriched,
  count(taxa_municipal_2023) / count(*) as coverage, count(taxa_municipal_2023) / count(*) > 0.90 as passed
from c
"""
