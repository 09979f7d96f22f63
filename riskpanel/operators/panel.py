"""The unit-level feature panel: one row per present unit, enriched without leakage.

Plan shape: one pass over the unit deliveries resolves current records (a shuffle on
the unit id); the school size is a partially aggregated count; every dimension is
aggregated or filtered to one row per key and joined with a checked broadcast, so the
unit rows are never shuffled on a (skewed) municipality key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.codes import region_of, state_of
from riskpanel.operators import dimensions as dims
from riskpanel.operators.joins import left_enrich
from riskpanel.operators.pupils import present_pupils
from riskpanel.session import run_folder
from riskpanel.sources.versions import read_versions, write_version
from riskpanel.spec import NUMERIC, PANEL_COLUMNS

PANEL_YEARS = (2023, 2024)
ATLAS_SNAPSHOT = 2010

PANEL_INPUTS = ("pupil_results", "school_census", "municipal_population", "municipal_gdp",
                "dev_atlas", "edu_index")


def decode_hierarchy(units: DataFrame) -> DataFrame:
    """Region from the municipality code's first digit; state from the state code."""
    return (units.withColumn("regiao", region_of("id_municipio"))
            .withColumn("sigla_uf", state_of("codigo_uf")))


def assemble_panel(tables: Mapping[str, DataFrame], years: Sequence[int] = PANEL_YEARS,
                   atlas_snapshot: int = ATLAS_SNAPSHOT, cut_lineage: bool = True) -> DataFrame:
    """Build the panel from the six raw inputs.

    The present units feed both the school sizes and the panel rows. With
    ``cut_lineage`` they are resolved once and written to the shared work folder, so the
    unit table is scanned and shuffled once (not once per branch) and a lost executor
    re-reads the files instead of recomputing the deduplication. Parquet files take a
    fraction of the room of a checkpoint, which holds whole rows.
    """
    units = present_pupils(tables["pupil_results"], tuple(years))
    if cut_lineage:
        spark = units.sparkSession
        path = run_folder(spark, "units")
        units.write.parquet(path)
        units = spark.read.schema(units.schema).parquet(path)
    sizes = dims.subgroup_sizes(units)
    census = dims.census_shares(tables["school_census"])
    population = tables["municipal_population"].select("ano", "id_municipio", "populacao")
    gdp = dims.lagged_gdp_per_capita(tables["municipal_gdp"], tables["municipal_population"])
    atlas = dims.static_snapshot(tables["dev_atlas"], atlas_snapshot)
    index = dims.prior_edition_index(tables["edu_index"], years)

    panel = decode_hierarchy(units)
    panel = left_enrich(panel, sizes, ["ano", "id_escola"], "school sizes")
    panel = left_enrich(panel, census, ["ano", "id_municipio"], "census shares")
    panel = left_enrich(panel, population, ["ano", "id_municipio"], "municipal_population")
    panel = left_enrich(panel, gdp, ["ano", "id_municipio"], "lagged GDP per capita")
    panel = left_enrich(panel, atlas, ["id_municipio"], "dev_atlas snapshot")
    panel = left_enrich(panel, index, ["ano", "id_municipio"], "prior edition index")
    return panel.select(*PANEL_COLUMNS)


def typed_panel(panel: DataFrame, numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """Compact types: numeric features as float32 (NaN -> NULL), label as int8."""
    def as_float(c: str):
        value = F.col(c).cast("double")
        return F.when(~F.isnan(value), value).cast("float").alias(c)

    out = []
    for c in panel.columns:
        if c in numeric:
            out.append(as_float(c))
        elif c == "alfabetizado":
            out.append(F.col(c).cast("tinyint").alias(c))
        else:
            out.append(F.col(c))
    return panel.select(*out)


def write_panel(panel: DataFrame, path: str) -> int:
    """Write the panel divided by year, replacing the table at ``path``; return its rows.

    The row count is read back from the written files, so the number reported is the
    number stored, and the write itself is the only pass over the inputs.
    """
    write_version(panel, path, "ano")
    return read_panel(panel.sparkSession, path).count()


def replace_year(panel_year: DataFrame, path: str, year: int) -> None:
    """Replace only the year ``year`` of a panel table, in one step.

    The new year is written beside the old one and takes its place when it is complete, so
    readers see one of them whole, and a run that stopped midway leaves the old one.
    """
    write_version(panel_year.where(F.col("ano") == year), path, "ano", [year])


def read_panel(spark, path: str) -> DataFrame:
    """Read a written panel back in panel column order."""
    table = read_versions(spark, path)
    if table is None:
        raise FileNotFoundError(f"no panel was written to {path}")
    return table.select(*PANEL_COLUMNS)


def read_by_year(spark, path: str) -> DataFrame:
    """Read a table partitioned by year; the year is a long, as in the inputs, whatever type
    Spark guesses from the folder names."""
    return spark.read.parquet(path).withColumn("ano", F.col("ano").cast("long"))
