"""Per-period and static dimensions keyed by (period, group), built before joining.

Each builder aggregates or filters its source down to one row per key, so the
enrichment joins are one-to-one and the dimension stays small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.codes import any_flag, safe_ratio
from riskpanel.sources.tables import ATLAS_COLUMNS

SHARE_FLAGS = [
    ("internet", "pct_internet"),
    ("internet_alunos", "pct_internet_alunos"),
    ("laboratorio_informatica", "pct_lab_informatica"),
    ("agua_potavel", "pct_agua_potavel"),
    ("esgoto_rede_publica", "pct_esgoto_rede_publica"),
    ("energia_rede_publica", "pct_energia_rede_publica"),
    ("quadra_esportes", "pct_quadra_esportes"),
    ("alimentacao", "pct_alimentacao"),
]

CENSUS_FEATURES = [
    "n_escolas_anos_iniciais", "pct_escolas_urbanas", "pct_biblioteca_ou_sala_leitura",
    "pct_internet", "pct_internet_alunos", "pct_lab_informatica", "pct_agua_potavel",
    "pct_esgoto_rede_publica", "pct_energia_rede_publica", "pct_quadra_esportes",
    "pct_alimentacao", "media_matriculas_ai_por_escola", "pct_equipamento_computador",
]

PRIOR_INDEX_FEATURES = ["ideb_ai_publica_anterior", "taxa_aprovacao_ai_anterior",
                        "nota_saeb_lp_ai_anterior"]


def subgroup_sizes(units: DataFrame, period: str = "ano", subgroup: str = "id_escola",
                   name: str = "alunos_avaliados_escola") -> DataFrame:
    """Rows per (period, subgroup); units with a NULL subgroup form no group.

    A grouped count with map-side partial aggregation: only one row per subgroup and
    partition crosses the shuffle, so a hot subgroup costs nothing extra.
    """
    return (units.where(F.col(subgroup).isNotNull())
            .groupBy(period, subgroup).agg(F.count(F.lit(1)).alias(name)))


def census_shares(census: DataFrame) -> DataFrame:
    """Roll active early-grade schools up to (year, municipality): count, shares, mean size.

    ``avg`` of a 0/1 flag ignores NULL flags; the library-or-reading-room share instead
    reads a NULL flag as 0, so its denominator is every school.
    """
    schools = census.where((F.col("tipo_situacao_funcionamento") == "1")
                           & (F.col("etapa_ensino_fundamental_anos_iniciais") == 1))
    aggs = {
        "n_escolas_anos_iniciais": F.count(F.lit(1)),
        "pct_escolas_urbanas": F.avg((F.col("tipo_localizacao") == "1").cast("long")),
        "pct_biblioteca_ou_sala_leitura": F.avg(any_flag("biblioteca", "sala_leitura")),
        **{alias: F.avg(F.col(flag)) for flag, alias in SHARE_FLAGS},
        "media_matriculas_ai_por_escola": F.avg("quantidade_matricula_fundamental_anos_iniciais"),
        "pct_equipamento_computador": F.avg(F.col("equipamento_computador")),
    }
    return (schools.groupBy("ano", "id_municipio")
            .agg(*[expr.cast("double" if name != "n_escolas_anos_iniciais" else "long").alias(name)
                   for name, expr in aggs.items()])
            .select("ano", "id_municipio", *CENSUS_FEATURES))


def lagged_ratio(numerator: DataFrame, denominator: DataFrame, num_col: str, den_col: str,
                 name: str, lag: int = 1, keys: Sequence[str] = ("id_municipio",),
                 period: str = "ano") -> DataFrame:
    """``num / den`` of period G, keyed to period G + lag (the period it serves).

    The shift is exact: a missing period G is not replaced by an earlier one, which a
    ``lag()`` window over the available periods would silently do.
    """
    joined = numerator.join(denominator.select(period, *keys, den_col), [period, *keys], "left")
    return joined.select((F.col(period) + F.lit(lag)).alias(period), *keys,
                         safe_ratio(num_col, den_col).alias(name))


def lagged_gdp_per_capita(gdp: DataFrame, population: DataFrame) -> DataFrame:
    return lagged_ratio(gdp, population, "pib", "populacao", "pib_per_capita_ano_anterior")


def static_snapshot(dim: DataFrame, snapshot: int, columns: Sequence[str] = ATLAS_COLUMNS,
                    key: str = "id_municipio", period: str = "ano") -> DataFrame:
    """One fixed snapshot of a dimension, joined on the group key alone."""
    return dim.where(F.col(period) == snapshot).select(key, *columns)


def prior_edition(index: DataFrame, years: Sequence[int], period: str = "ano") -> DataFrame:
    """Map each period to the last edition strictly before it (one edition per period).

    A group missing from that edition gets no row (so NULL after a left join), never an
    older edition's value: this is not a per-key as-of join.
    """
    per_year = index.agg(*[F.max(F.when(F.col(period) < int(y), F.col(period))).alias(f"_e{i}")
                           for i, y in enumerate(years)])
    stacked = ", ".join(f"{int(y)}L, _e{i}" for i, y in enumerate(years))
    chosen = per_year.selectExpr(f"stack({len(years)}, {stacked}) as ({period}, edition)")
    chosen = chosen.where(F.col("edition").isNotNull())
    return F.broadcast(chosen).join(index.withColumnRenamed(period, "edition"), "edition").drop("edition")


def prior_edition_index(edu_index: DataFrame, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Public early-grade education index of the last edition before each year."""
    rows = edu_index.where((F.col("ensino") == "fundamental")
                           & (F.col("anos_escolares") == "iniciais (1-5)")
                           & (F.col("rede") == "publica"))
    picked = prior_edition(rows, years)
    return picked.select("ano", "id_municipio",
                         F.col("ideb").alias("ideb_ai_publica_anterior"),
                         F.col("taxa_aprovacao").alias("taxa_aprovacao_ai_anterior"),
                         F.col("nota_saeb_lingua_portuguesa").alias("nota_saeb_lp_ai_anterior"))


def priority_pick(rows: DataFrame, key: Sequence[str], category: str,
                  priorities: Sequence[str]) -> DataFrame:
    """One row per key from its best-ranked category, even if that row's values are NULL.

    Rows of other categories are ignored. The window is partitioned by the key and holds
    at most ``len(priorities)`` rows, so it never concentrates work in one task.
    """
    rank_map = F.create_map(*[x for i, p in enumerate(priorities) for x in (F.lit(p), F.lit(i))])
    ranked = rows.withColumn("_prio", F.try_element_at(rank_map, F.col(category)))
    ranked = ranked.where(F.col("_prio").isNotNull())
    order = Window.partitionBy(*key).orderBy("_prio")
    return (ranked.withColumn("_pos", F.row_number().over(order))
            .where(F.col("_pos") == 1).drop("_pos", "_prio"))


# Network categories of the upstream outcome table, best first.
HISTORY_NETWORK_PRIORITY = ["Publica (Estadual e Municipal)", "Municipal", "Estadual"]


def previous_outcome(history: DataFrame, year: int = 2023) -> DataFrame:
    """The group's outcome of ``year`` from its best-ranked public network category."""
    picked = priority_pick(history.where(F.col("ano") == year), ["id_municipio"], "rede",
                           HISTORY_NETWORK_PRIORITY)
    return picked.select("id_municipio", "rede",
                         F.col("taxa_alfabetizacao").alias(f"taxa_municipal_{year}"),
                         F.col("media_portugues").alias(f"media_portugues_{year}"))


def latest_snapshot(rows: DataFrame, period: str = "ano") -> DataFrame:
    """Rows of the latest period in the whole table (one snapshot for all keys)."""
    latest = rows.agg(F.max(period).alias("_latest"))
    return rows.join(F.broadcast(latest), F.col(period) == F.col("_latest"), "inner").drop("_latest")
