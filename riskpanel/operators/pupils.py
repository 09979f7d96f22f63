"""Unit records: current-record resolution, the measured population and validation.

Deliveries carry exact repeats and corrections (a later load of the same unit). The
current record of a unit is its row with the latest load time; copies collapse.
Resolution shuffles once on the unit id, which is never skewed (a unit has a handful
of rows at most), so it scales linearly with the delivery size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT, LOADED_AT = "id_aluno", "carregado_em"
PRESENT = "Presente"
VALID_PRESENCE = ("Presente", "Ausente")
VALID_YEARS = (2023, 2024)
LEAKING_SCORE = "proficiencia"


def current_records(records: DataFrame, unit: str = UNIT, loaded_at: str = LOADED_AT) -> DataFrame:
    """Keep, per unit, the row with the latest load time (exact repeats count once).

    Rows of one unit that share a load time are copies, so which copy survives does not
    matter. Ordering on the load time alone keeps column pruning intact: columns no
    later step reads are never scanned.
    """
    order = Window.partitionBy(unit).orderBy(F.col(loaded_at).desc_nulls_last())
    return (records.withColumn("_pos", F.row_number().over(order))
            .where(F.col("_pos") == 1).drop("_pos"))


def present_pupils(records: DataFrame, years: tuple[int, ...] | None = None) -> DataFrame:
    """Measured population: current records of present units, without the leaking score.

    Absent units and units of unknown presence are dropped, because their stored label
    of 0 is a filler. Presence is judged on the current record, after corrections.
    """
    current = current_records(records).where(F.col("presenca") == PRESENT)
    if years is not None:
        current = current.where(F.col("ano").isin(list(years)))
    return current.select("id_aluno", "ano", "id_municipio", "codigo_uf", "id_escola", "rede",
                          "peso_aluno", "alfabetizado")


def scored_pupils(records: DataFrame, year: int) -> DataFrame:
    """Current present records of one year that carry a measured score.

    Keeps the score column: callers use it only to grade or stand in for predictions,
    never as a model feature.
    """
    return (current_records(records)
            .where((F.col("presenca") == PRESENT) & (F.col("ano") == year)
                   & F.col(LEAKING_SCORE).isNotNull()))


def rejection_reason(unit: str = UNIT) -> Column:
    """Why a delivered row is invalid, or NULL for a valid row (first failing rule wins)."""
    return (F.when(F.col(unit).isNull(), F.lit("missing id_aluno"))
            .when(F.col("ano").isNull(), F.lit("missing ano"))
            .when(F.col(LOADED_AT).isNull(), F.lit("missing carregado_em"))
            .when(~F.col("ano").isin(list(VALID_YEARS)), F.lit("ano out of range"))
            .when(F.col("peso_aluno") < 0, F.lit("negative peso_aluno"))
            .when(F.col("presenca").isNull() | ~F.col("presenca").isin(list(VALID_PRESENCE)),
                  F.lit("invalid presenca")))


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    tagged = records.withColumn("reason", rejection_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def upsert_current(existing: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Merge a validated delivery into a current-record table.

    Same result as resolving everything at once: the newer load wins, an older late
    load never overwrites a newer one, and re-applying a delivery changes nothing.
    """
    combined = delivery if existing is None else existing.unionByName(delivery)
    return current_records(combined)
