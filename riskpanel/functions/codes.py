"""Column expressions for codes, labels and null-aware arithmetic.

All of these are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region names by the first digit of a 7-digit municipality code.
REGION_BY_DIGIT = {
    "1": "Norte",
    "2": "Nordeste",
    "3": "Sudeste",
    "4": "Sul",
    "5": "Centro-Oeste",
}

# State abbreviations by 2-digit state code.
STATE_BY_CODE = {
    "11": "RO", "12": "AC", "13": "AM", "14": "RR", "15": "PA", "16": "AP", "17": "TO",
    "21": "MA", "22": "PI", "23": "CE", "24": "RN", "25": "PB", "26": "PE", "27": "AL",
    "28": "SE", "29": "BA",
    "31": "MG", "32": "ES", "33": "RJ", "35": "SP",
    "41": "PR", "42": "SC", "43": "RS",
    "50": "MS", "51": "MT", "52": "GO", "53": "DF",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(mapping: dict[str, str], key: Column | str) -> Column:
    """Exact literal lookup; any value not in ``mapping`` (or NULL) gives NULL."""
    literal_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(literal_map, _col(key))


def region_of(municipality_code: Column | str) -> Column:
    """Region name decoded from the first character of a municipality code."""
    return lookup(REGION_BY_DIGIT, F.substring(_col(municipality_code), 1, 1))


def state_of(state_code: Column | str) -> Column:
    """State abbreviation from a state code, compared exactly as stored."""
    return lookup(STATE_BY_CODE, state_code)


def code_from_number(number: Column | str) -> Column:
    """A numeric code (e.g. 3512345.0) as its decimal digits ('3512345')."""
    return _col(number).cast("long").cast("string")


def display_label(name: Column | str, state: Column | str) -> Column:
    """'name (state)'; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(name), F.lit(" ("), _col(state), F.lit(")"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Ratio that is NULL on a zero or missing divisor instead of failing or giving inf."""
    den = _col(denominator).cast("double")
    return F.when(den != 0, F.try_divide(_col(numerator).cast("double"), den))


def predicate_flag(condition: Column) -> Column:
    """A comparison as 0/1, keeping NULL when the comparison is NULL."""
    return condition.cast("long")


def any_flag(*flags: Column | str) -> Column:
    """OR of 0/1 flags where a NULL flag counts as 0."""
    return F.greatest(*[F.coalesce(_col(f), F.lit(0)) for f in flags])


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """sum(w * v) / sum(w) over rows where both are present; NULL when the weight sum is 0."""
    v, w = _col(value).cast("double"), _col(weight).cast("double")
    present = v.isNotNull() & w.isNotNull()
    num = F.sum(F.when(present, v * w))
    den = F.sum(F.when(present, w))
    return F.when(den != 0, num / den)
