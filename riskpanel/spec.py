"""Column roles of the unit panel and the leakage rules every feature set must obey.

The roles are a value passed to the jobs, not module state, so an experiment that adds
features builds a new spec instead of editing a global list.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from riskpanel.operators.dimensions import CENSUS_FEATURES, PRIOR_INDEX_FEATURES
from riskpanel.sources.tables import ATLAS_COLUMNS

KEYS = ["id_aluno", "ano", "id_municipio", "id_escola"]
WEIGHT = "peso_aluno"
LABEL = "alfabetizado"
CATEGORICAL = ["rede", "regiao", "sigla_uf"]
NUMERIC = (["alunos_avaliados_escola"] + CENSUS_FEATURES + ["populacao", "pib_per_capita_ano_anterior"]
           + ATLAS_COLUMNS + PRIOR_INDEX_FEATURES)
LEAKING = ["proficiencia"]
# Outcome aggregates of the assessment year itself: allowed only from earlier years.
SAME_PERIOD_OUTCOMES = ["taxa", "taxa_2024", "taxa_real_2024", "taxa_alfabetizacao", "n_alunos"]
# Municipal outcomes that carry their year in the name, such as taxa_municipal_2023.
DATED_OUTCOME = re.compile(r"(?:taxa|media)_\w*?(\d{4})")

# Panel column order: keys, weight, label, categorical block, numeric block.
PANEL_COLUMNS = ["id_aluno", "ano", "id_municipio", "id_escola", WEIGHT, LABEL] + CATEGORICAL + NUMERIC


class LeakageError(ValueError):
    """A feature specification would let the outcome or an identifier into the model."""


@dataclass(frozen=True)
class FeatureSpec:
    """Which panel columns play which role."""

    numeric: tuple[str, ...] = tuple(NUMERIC)
    categorical: tuple[str, ...] = tuple(CATEGORICAL)
    label: str = LABEL
    weight: str = WEIGHT
    group: str = "id_municipio"
    period: str = "ano"
    unit: str = "id_aluno"
    keys: tuple[str, ...] = tuple(KEYS)
    forbidden: tuple[str, ...] = field(default=tuple(LEAKING + SAME_PERIOD_OUTCOMES))
    cohort: int | None = None

    @property
    def features(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)

    def with_extra_numeric(self, *columns: str, cohort: int | None = None) -> "FeatureSpec":
        """Add features; outcomes of a stated year also need the year of the cohort they describe."""
        return replace(self, numeric=tuple(self.numeric) + tuple(columns), cohort=cohort or self.cohort)

    def _not_earlier(self, column: str) -> bool:
        dated = DATED_OUTCOME.fullmatch(column)
        return dated is not None and (self.cohort is None or int(dated[1]) >= self.cohort)

    def validate(self) -> "FeatureSpec":
        """Raise ``LeakageError`` before any fitting if a feature could leak."""
        feats = self.features
        bad = {
            "the label": [c for c in feats if c == self.label],
            "the weight": [c for c in feats if c == self.weight],
            "a key": [c for c in feats if c in self.keys or c in (self.unit, self.group, self.period)],
            "the outcome score or a same-period outcome aggregate": [
                c for c in feats if c in self.forbidden or self._not_earlier(c)],
        }
        problems = [f"{', '.join(cols)} is {what}" for what, cols in bad.items() if cols]
        if len(set(feats)) != len(feats):
            problems.append("a feature is listed twice")
        if problems:
            raise LeakageError("rejected feature specification: " + "; ".join(problems))
        return self


def role_of(column: str, spec: FeatureSpec = FeatureSpec()) -> str:
    if column in spec.keys:
        return "key"
    if column == spec.weight:
        return "weight"
    if column == spec.label:
        return "label"
    if column in spec.categorical:
        return "categorical"
    if column in spec.numeric:
        return "numeric"
    return "other"
