"""Personal data in texts: fixed rules, and more spans by weak supervision.

The rules find e-mail addresses, IP addresses, card and phone numbers. Looser
patterns propose further spans of all four kinds, such as national phone numbers. Three kinds
of labelers vote on every proposal: the rules, word lists, and the words before it.
Expectation maximisation estimates how reliable each labeler is from the counts of
vote patterns, and its posteriors train a classifier over features of the span.

All work on texts is done by column expressions. Only counts of vote and feature
patterns, of which there are a few hundred at most, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.expressions import let, running_sums
from effectlab.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep the search linear in long runs of
# letters or digits; they don't change what matches. Runs of fewer than 13 digits can't
# be card numbers, and most numbers in texts are shorter.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_MARK = {"email": "@", "phone": "+"}
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

# Looser ways to write the same: "jo (at) example (dot) com", 10[.]0[.]0[.]1, card numbers
# with dots, and phone numbers as written in the US, France, Germany and Spain.
_DOT = r"(?:\[\.\]|\(\.\)|\[dot\]|\(dot\))"
PROPOSALS = {
    "email": r"(?<![\w.])[\w.]{1,64} ?[(\[](?:at|AT)[)\]] ?[\w-]{1,64}(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[a-z]{2,12})++",
    "ip": rf"(?<![0-9.])[0-9]{{1,3}}(?: ?{_DOT} ?[0-9]{{1,3}}){{3}}(?![0-9])",
    "card": r"(?<![0-9._/])[0-9]{4}(?:[._/][0-9]{4}){2}[._/][0-9]{1,7}(?![0-9._/])",
    "phone": r"(?<![0-9.+-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4}"
    r"|\(?0[1-9][0-9]{1,4}(?:\) ?|[ /-])[0-9]{5,8}|[6-9][0-9]{2}(?:(?:[ .-][0-9]{3}){2}|(?:[ .-][0-9]{2}){3}))(?![0-9.-]?[0-9])",
}
# Endings of addresses, the starts of card numbers and of phone numbers without
# punctuation, and words that stand before personal data or before other numbers.
LISTED = {
    "email": r"(?:com|org|net|edu|gov|io|info|co|app|dev|eu|uk|de|at|ch|fr|be|es|it|pt|nl|pl|se|ca|us|mx|br|au)[)\]]?$",
    "ip": _IP_PARTS,
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^(?:1?[2-9][0-9]{2}[2-9][0-9]{6}|0[1-9][0-9]{6,11}|[6-9][0-9]{8})$",
}
CUES = {
    "email": "mail|contact|kontakt|correo|courriel|contacto|reach|write to|schreib|écri|escrib",
    "ip": r"\bip\b|address|adresse|dirección|host|server|client|login|from|visitor",
    "card": "card|visa|master|amex|karte|carte|tarjeta|credit|payment|paid with",
    "phone": "phone|tel|call|fax|mobil|móvil|handy|portable|reach|appel|ruf|llam|whatsapp",
}
OTHERS = "isbn|order|invoice|version|serial|ticket|item|part no|page|build|release|rechnung|facture|factura|="
CONTEXT = 24


def _located(text: Column, pattern: str, present: Column) -> Column:
    """The matches of a pattern with their code point ranges and the text just before
    each. The work is linear in the text, but for the sums over very many matches."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))
    place = lambda end, x: F.struct(
        (end - F.length(x["m"])).alias("s"), end.alias("e"), x["m"].alias("m"), F.substring(x["gap"], -CONTEXT, CONTEXT).alias("before")
    )
    ends = lambda found: running_sums(F.transform(found, lambda x: F.length(x["gap"]) + F.length(x["m"])))
    whole = let(F.filter(pieces, lambda x: x["m"].isNotNull()), lambda found: F.zip_with(ends(found), found, place))
    return F.when(present, whole).otherwise(F.expr("CAST(array() AS array<struct<s:int,e:int,m:string,before:string>>)"))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its check digit."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda acc, i: acc
        + F.when((F.length(digits) - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
            F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(digits, i, F.lit(1)).cast("int") + 1)
        ),
    )
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        return match.rlike(_IP_PARTS)
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(digits)).otherwise(F.lit(False))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _passes(kind: str) -> Callable[[Column], Column]:
    return lambda x: _valid(kind, x["m"])


def _span(kind: str | None = None) -> Callable[[Column], Column]:
    return lambda x: F.struct((F.lit(kind) if kind else x["kind"]).alias("kind"), x["s"].alias("s"), x["e"].alias("e"))


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda x: x["kind"] == kind


def _votes(kind: str, by_rule: bool) -> Callable[[Column], Column]:
    """What the labelers say of a span (1 personal, -1 not, 0 nothing) and the
    features of the classifier."""
    return lambda x: _vote(x, kind, by_rule)


def _vote(x: Column, kind: str, by_rule: bool) -> Column:
    before, plain = F.lower(x["before"]), F.regexp_replace(x["m"], "[^0-9]", "")
    named = {"email": F.lower(x["m"]), "ip": F.btrim(F.regexp_replace(x["m"], "[^0-9]+", "."), F.lit("."))}.get(kind, plain)
    listed = named.rlike(LISTED[kind])
    listed = listed & F.length(plain).between(13, 19) & _luhn(plain) if kind == "card" else listed
    context = F.when(before.rlike(OTHERS), -1).when(before.rlike(CUES[kind]), 1).otherwise(0)
    return F.struct(
        F.lit(kind).alias("kind"), x["s"].alias("s"), x["e"].alias("e"),
        F.lit(int(by_rule)).alias("rule"), F.when(listed, 1).otherwise(-1).alias("listed"), context.alias("context"),
        F.least(F.floor((x["e"] - x["s"]) / 8), F.lit(5)).cast("int").alias("length"),
        F.size(F.array_distinct(F.split(F.regexp_replace(x["m"], r"[\w]", ""), ""))).cast("int").alias("marks"),
    )


def propose(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``base`` spans of the rules and the ``proposed`` spans with
    votes and features. A null text has none."""
    text = F.col("text")
    digit = text.rlike("[0-9]")
    present = {k: F.contains(text, F.lit(_MARK[k])) if k in _MARK else digit for k in KINDS}
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *(_located(text, RULES[k], present[k]).alias(f"_{k}") for k in KINDS))
    rows = rows.select("doc_id", "text", *(F.filter(f"_{k}", _passes(k)).alias(k) for k in KINDS))
    loose = {"email": text.rlike(r"[(\[](?:at|AT)[)\]]"), "ip": text.rlike(_DOT), "card": text.rlike("[0-9]{4}[._/][0-9]{4}[._/]"), "phone": digit}
    rows = rows.select("*", *(_located(text, p, loose[k]).alias(f"more_{k}") for k, p in PROPOSALS.items()))
    base = F.concat(*(F.transform(k, _span(k)) for k in KINDS))
    new = lambda x: ~F.exists("base", lambda b: (b["s"] < x["e"]) & (x["s"] < b["e"]))
    rows = rows.select("*", base.alias("base"))
    proposed = [F.transform(k, _votes(k, True)) for k in KINDS]
    proposed += [F.transform(F.filter(f"more_{k}", new), _votes(k, False)) for k in KINDS]
    return rows.select("doc_id", "base", F.concat(*proposed).alias("proposed"))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that spans with each pattern of votes are personal data, by
    expectation maximisation over (votes, count) pairs. Each labeler has its own
    rates of votes on personal and on other spans, independent given the truth."""
    belief = {v: min(0.9, max(0.1, 0.5 + 0.2 * sum(v))) for v, _ in patterns}
    for _ in range(rounds):
        seen = [defaultdict(lambda: 1.0) for _ in (0, 1)]
        total = [1.0, 1.0]
        for votes, n in patterns:
            for y, p in enumerate((1 - belief[votes], belief[votes])):
                total[y] += p * n
                for labeler in enumerate(votes):
                    seen[y][labeler] += p * n
        for votes, _ in patterns:
            odds = math.log(total[1] / total[0])
            for labeler in enumerate(votes):
                odds += math.log(seen[1][labeler] / (total[1] + 3)) - math.log(seen[0][labeler] / (total[0] + 3))
            belief[votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return belief


def train_classifier(counts: list[tuple[tuple[int, ...], tuple, int]], rounds: int = 300, rate: float = 0.5) -> dict[tuple, float]:
    """Logistic regression of the posteriors of the votes on features of spans,
    from (votes, features, count) triples: a probability for each set of features."""
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for votes, _, n in counts:
        patterns[votes] += n
    belief = reliabilities(list(patterns.items()))
    weights: dict[tuple, float] = defaultdict(float)
    total = sum(n for *_, n in counts) or 1
    chance = lambda features: 1 / (1 + math.exp(-weights["bias",] - sum(weights[f] for f in enumerate(features))))
    for _ in range(rounds):
        step: dict[tuple, float] = defaultdict(float)
        for votes, features, n in counts:
            error = (belief[votes] - chance(features)) * n / total
            for f in chain([("bias",)], enumerate(features)):
                step[f] += error
        for f, e in step.items():
            weights[f] += rate * 4 * e
    return {features: chance(features) for _, features, _ in counts}


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row for each document with ``base`` and ``spans``, arrays of (kind, s, e)
    in code points, end exclusive, by kind and start. ``spans`` adds to the base
    the proposals that the classifier finds likelier than ``threshold``. Repeated
    rows stay repeated and other columns are ignored."""
    found = materialize(propose(docs))
    votes, features = ["rule", "listed", "context"], ["kind", "listed", "context", "length", "marks"]
    each = found.select(F.explode("proposed").alias("x")).select("x.*")
    used = list(dict.fromkeys(votes + features))
    counts = [(tuple(r[v] for v in votes), tuple(r[f] for f in features), r["count"]) for r in each.groupBy(*used).count().collect()]
    kept = [f for f, p in train_classifier(counts).items() if p > threshold]
    key = lambda x: F.concat_ws(":", *(x[f].cast("string") for f in features))
    chosen = F.filter("proposed", lambda x: (x["rule"] == 0) & key(x).isin([":".join(map(str, f)) for f in kept]))
    added = F.transform(chosen, _span())
    whole = F.concat("base", added) if kept else F.col("base")
    by_kind = [F.array_sort(F.filter(whole, _is(k))) for k in KINDS]
    return found.select("doc_id", "base", F.concat(*by_kind).alias("spans"))


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each of ``documents``."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda c: F.array_join(F.transform(c, lambda x: F.concat_ws(":", x["kind"], x["s"].cast("string"), x["e"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("base", _is(k))).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
