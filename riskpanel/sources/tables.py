"""Declared schemas of the raw inputs and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps a delivery whose
files drift in type from silently changing the plan, and lets Spark prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CENSUS_FLAGS = [
    "biblioteca", "sala_leitura", "internet", "internet_alunos", "laboratorio_informatica",
    "agua_potavel", "esgoto_rede_publica", "energia_rede_publica", "quadra_esportes",
    "alimentacao", "equipamento_computador",
]

ATLAS_COLUMNS = [
    "idhm", "idhm_e", "idhm_l", "idhm_r", "indice_gini", "renda_pc", "prop_pobreza",
    "prop_pobreza_criancas", "taxa_analfabetismo_15_mais", "taxa_criancas_fora_escola_6_14",
    "expectativa_anos_estudo", "taxa_agua_encanada",
]

TARGET_YEARS = list(range(2024, 2031))

SCHEMAS: dict[str, T.StructType] = {
    "pupil_results": _schema(
        ("id_aluno", L), ("ano", L), ("id_municipio", S), ("codigo_uf", S), ("id_escola", S),
        ("rede", S), ("peso_aluno", D), ("alfabetizado", B), ("presenca", S),
        ("proficiencia", D), ("carregado_em", T.TimestampType())),
    "school_census": _schema(
        ("id_escola", S), ("ano", L), ("id_municipio", S), ("tipo_localizacao", S),
        ("tipo_situacao_funcionamento", S), ("etapa_ensino_fundamental_anos_iniciais", L),
        ("quantidade_matricula_fundamental_anos_iniciais", L),
        *[(flag, L) for flag in CENSUS_FLAGS]),
    "municipal_population": _schema(("ano", L), ("id_municipio", S), ("populacao", L)),
    "municipal_gdp": _schema(("ano", L), ("id_municipio", S), ("pib", D)),
    "dev_atlas": _schema(("ano", L), ("id_municipio", S), *[(c, D) for c in ATLAS_COLUMNS]),
    "edu_index": _schema(
        ("ano", L), ("id_municipio", S), ("ensino", S), ("anos_escolares", S), ("rede", S),
        ("ideb", D), ("taxa_aprovacao", D), ("nota_saeb_lingua_portuguesa", D)),
    "municipalities": _schema(("id_municipio", S), ("nome", S), ("sigla_uf", S)),
    "literacy_targets": _schema(
        ("ano", L), ("id_municipio", S), ("rede", S), ("taxa_alfabetizacao", D),
        *[(f"meta_alfabetizacao_{y}", D) for y in TARGET_YEARS]),
    "outcome_history": _schema(
        ("ano", L), ("id_municipio", S), ("rede", S), ("taxa_alfabetizacao", D),
        ("media_portugues", D)),
    "target_results": _schema(
        ("nivel", S), ("id_entidade", S), ("ano", L), ("taxa_alfabetizacao", D),
        ("meta_2030", D), ("gap_para_meta_2030", D)),
    "muni_shapes": _schema(("code_muni", D), ("geometry", T.BinaryType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"no declared schema for table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
