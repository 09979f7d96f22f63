"""Personal data by weak supervision, with DataFrame functions only.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Looser patterns propose further spans. Three labelers vote on each span: the pattern that
found it, a gazetteer (mail domains, calling codes, card issuers) and the words before it.
Expectation-maximisation estimates from the votes alone how reliable each labeler is; the
spans it believes in train a naive Bayes classifier over votes and shape, which decides
which looser spans are kept. Both steps work on counts of equal votes and shapes, a table
whose size the patterns bound, so only it reaches the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts a match only where one can start, so that long runs take linear time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?:at|@)[\])]\x20?"
             r"[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(](?:dot|\.)[\])])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9A-Za-z-])(?!\.[0-9])",
}
# What a text must hold for a pattern to be tried at all.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
LOOSE_NEEDS = {"email": r"[\[(](?:at|@)[\])]", "ip": r"[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:", "phone": r"[0-9][\x20.-][0-9]{3}"}

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
GAZETTEER = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|info|io|co|us|uk|de|fr|es|it|br|pt|nl|ch|at|eu)$",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^\(?0?[2-9][0-9]{1,3}\)?[\x20.-]",
}
CONTEXT_WORDS = {
    "email": "e-?mail|mail|contact|kontakt|write|reply|correo|courriel|adresse",
    "ip": "ip|server|host|address|addr|client|remote|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta|payment",
    "phone": "phone|tel|call|mobile|cell|fax|whatsapp|telefon|t[ée]l[ée]phone|tel[ée]fono|rufen|llame|appelez",
}
OTHER_WORDS = "order|invoice|isbn|issn|version|ref|reference|serial|ticket|part|article|model|id"
SPAN = "array<struct<kind:string,start:int,end:int,found:string,strict:boolean>>"


def _located(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    """Non-overlapping matches with their places in code points, from the lengths of what lies between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                        pair["found"].alias("found"), F.lit(strict).alias("strict"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, between, lambda f, b: F.struct(f.alias("found"), b.alias("between")))
    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def _luhn(number: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    value = F.transform(digits, lambda d, i: (
        F.when(i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10)))
    return F.aggregate(value, F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """What a strict match must fulfil besides its pattern."""
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return _luhn(found)
    if kind == "phone":
        return F.length(F.regexp_replace(found, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, by kind in the order of ``KINDS``, then by start."""
    empty = F.array().cast(SPAN)
    parts = []
    for kind in KINDS:
        tried = text.contains(NEEDS[kind]) if NEEDS[kind] else text.rlike(STRICT[kind])
        spans = F.filter(_located(text, STRICT[kind], kind, True), lambda s: _holds(kind, s["found"]))
        parts.append(F.when(tried, spans).otherwise(empty))
    return F.concat(*parts)


def loose_spans(text: Column, strict: Column) -> Column:
    """Further candidate spans that overlap none of the strict ones."""
    empty = F.array().cast(SPAN)
    found = F.concat(*[F.when(text.rlike(LOOSE_NEEDS[kind]), _located(text, pattern, kind, False)).otherwise(empty)
                       for kind, pattern in LOOSE.items()])
    return F.filter(found, lambda s: ~F.exists(strict, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def _by_kind(kind: Column, values: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for k, value in values.items():
        chosen = F.when(kind == k, value).otherwise(chosen)
    return chosen


def _described(text: Column, span: Column) -> Column:
    """A span with its votes (1 yes, -1 no, 0 none) and its shape, as one short string."""
    before = F.lower(F.substring(text, F.greatest(span["start"] - 29, F.lit(1)), F.least(span["start"], F.lit(30))))
    gazetteer = _by_kind(span["kind"], {k: span["found"].rlike(p) for k, p in GAZETTEER.items()})
    named = _by_kind(span["kind"], {k: before.rlike(rf"\b(?:{w})\b") for k, w in CONTEXT_WORDS.items()})
    context = F.when(named, 1).when(before.rlike(rf"\b(?:{OTHER_WORDS})\b"), -1).otherwise(0)
    digits = F.length(F.regexp_replace(span["found"], "[^0-9]", ""))
    shape = F.concat_ws(" ", span["kind"], F.least(F.floor(digits / 3), F.lit(7)).cast("string"),
                        F.when(span["found"].contains("("), "round").otherwise("plain"))
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["strict"].alias("strict"),
                    F.array(F.when(span["strict"], 1).otherwise(0), F.when(gazetteer, 1).otherwise(-1), context).alias("votes"),
                    shape.alias("shape"))


def candidates(text: Column) -> Column:
    """All spans of a text, strict and loose, with votes and shapes; a null text has none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    strict = strict_spans(text)
    return F.transform(F.concat(strict, loose_spans(text, strict)), lambda s: _described(text, s))


@dataclass(frozen=True)
class SpanModel:
    """Votes' reliabilities and the accepted combinations of votes and shape."""

    reliability: dict[tuple[int, int], tuple[float, float]]
    accepted: tuple[str, ...]


def _posterior(votes: tuple[int, ...], prior: float, says: dict) -> float:
    yes, no = math.log(prior), math.log(1 - prior)
    for labeler, vote in enumerate(votes):
        yes += math.log(says[labeler, vote][0])
        no += math.log(says[labeler, vote][1])
    return 1 / (1 + math.exp(min(no - yes, 700)))


def fit_spans(spans: DataFrame, column: str = "candidates", rounds: int = 50, least: float = 0.9) -> SpanModel:
    """Estimate reliabilities and train the span classifier on every candidate in ``column``."""
    kinds = (spans.select(F.explode(column).alias("s")).groupBy("s.votes", "s.shape").count().collect())
    counts = [(tuple(r["votes"]), r["shape"], r["count"]) for r in kinds]
    values = [(i, v) for i in range(3) for v in (-1, 0, 1)]
    # Labelers start as better than chance; without that the two classes could swap.
    says = {(i, v): ((0.2, 0.3, 0.5)[v + 1], (0.5, 0.3, 0.2)[v + 1]) for i, v in values}
    prior = 0.5
    for _ in range(rounds):
        yes, no = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
        total = believed = 0.0
        for votes, _, n in counts:
            p = _posterior(votes, prior, says)
            total, believed = total + n, believed + n * p
            for labeler, vote in enumerate(votes):
                yes[labeler, vote] += n * p
                no[labeler, vote] += n * (1 - p)
        prior = (believed + 1) / (total + 2)
        says = {(i, v): (yes[i, v] / sum(yes[i, u] for u in (-1, 0, 1)), no[i, v] / sum(no[i, u] for u in (-1, 0, 1)))
                for i, v in values}

    shapes: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for votes, shape, n in counts:
        p = _posterior(votes, prior, says)
        shapes[shape][0] += n * p
        shapes[shape][1] += n * (1 - p)
    sums = [sum(s[c] for s in shapes.values()) for c in (0, 1)]
    accepted = []
    for votes, shape, _ in counts:
        p = _posterior(votes, prior, says)
        odds = p / max(1 - p, 1e-12) * (shapes[shape][0] / sums[0]) / (shapes[shape][1] / sums[1])
        if odds / (1 + odds) >= least and sum(votes) > 0:
            accepted.append(" ".join(map(str, votes)) + " " + shape)
    return SpanModel(says, tuple(sorted(set(accepted))))


def accepted_spans(found: Column, model: SpanModel) -> Column:
    """(kind, start, end) of the strict spans and of the loose ones that the model accepts, in order."""
    def signature(s: Column) -> Column:
        return F.concat_ws(" ", F.transform(s["votes"], lambda v: v.cast("string")), s["shape"])

    kept = F.filter(found, lambda s: s["strict"] | signature(s).isin(*model.accepted) if model.accepted else s["strict"])
    order = F.transform(kept, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("no"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(order), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def joined(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, strict, spans) of every row: the strict spans and all accepted ones.

    Places count code points from 0, the end is exclusive. A null or empty text has no
    spans; repeated rows give repeated results; other columns are left out.
    """
    from riskpanel.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(docs.sparkSession)
    found = docs.select(F.col(id_col), candidates(F.col(text_col)).alias("candidates")).checkpoint()
    model = fit_spans(found)
    return found.select(id_col, F.filter("candidates", lambda s: s["strict"]).alias("strict"),
                        accepted_spans(F.col("candidates"), model).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        parts = F.concat(done["parts"], F.array(
            F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        inside = span["start"] < done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(inside, done["parts"]).otherwise(parts).alias("parts"))

    rest = F.aggregate(ordered, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with personal data in ``text_col`` masked; all columns and rows stay, a null text stays null.

    The candidates are found once and written with the rows, which are then read for learning and for masking.
    """
    from riskpanel.session import run_folder

    path = run_folder(docs.sparkSession, "candidates")
    docs.withColumn("_candidates", candidates(F.col(text_col))).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    model = fit_spans(found.select(F.col("_candidates").alias("candidates")))
    return found.withColumn(text_col, masked(F.col(text_col), accepted_spans(F.col("_candidates"), model))).drop("_candidates")
