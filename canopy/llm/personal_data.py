"""Personal data in texts: addresses, numbers and credentials, with their places.

Emails, IP addresses, payment cards and phone numbers have shapes that can be
checked.  Credentials have none: several weak labelers vote on each token that
might be one, expectation-maximisation finds out how reliable each labeler is from
how they agree over all documents, and a classifier learns from the result.

Everything per document is a column expression.  The driver sees only how many
tokens share each combination of votes and features.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import common

#: Shapes of the checked kinds, in the order in which they are reported.  They find what the
#: plain patterns would; possessive repeats and the looks behind only spare attempts
#: that can't succeed.
SHAPES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9][0-9 -]+",  # in a text whose other spaces and hyphens are masked
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+",
}
#: What a text holds if it may hold the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]", "secret": "[0-9]"}
#: Spaces and hyphens that don't join two digits.
_LOOSE = r"(?<![0-9])[ -]|[ -](?![0-9])"
#: Names that credentials are given, in front of them.
SECRET_NAMES = ["password", "passwd", "pwd", "token", "secret", "key", "apikey", "auth", "credential", "bearer"]
_SPAN = "struct<start: int, end: int, value: string, before: string>"
#: Spans that are collected before they are added to those found earlier in a text.
_BLOCK = 64


def _checked(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|\z)){4}\z")
    if kind == "phone":
        return count.between(9, 15)
    if kind == "card":  # every second digit from the right counts twice, and its digits are added up
        odd = F.transform(F.split(F.reverse(digits), ""), lambda d, k: d.cast("int") * (1 + k % 2))
        total = F.aggregate(odd, F.lit(0), lambda a, d: a + d - F.when(d > 9, 9).otherwise(0))
        return F.when(count.between(12, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _in_turn(items: Column, step: Callable[[Column, Column, Column], Column], result: str) -> Column:
    """What ``step(at, found, block)`` adds to ``found`` for each block of ``items``, from first to last.

    ``step`` returns a struct of the place reached, ``at``, and an array of ``result``, ``found``.  An array
    that grows by one item at a time is copied each time, so long ones are built from blocks.
    """
    none, blocks = F.array().cast(f"array<{result}>"), F.array().cast(f"array<array<{result}>>")

    def add(state: Column, k: Column, items: Column) -> Column:
        done = step(state["at"], none, F.slice(items, k * _BLOCK + 1, F.lit(_BLOCK)))
        return _let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["found"], F.array(d["found"])).alias("found")))

    def all_blocks(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), (F.size(items) / _BLOCK).cast("int"))
        start = F.struct(F.lit(0).alias("at"), blocks.alias("found"))
        return F.flatten(F.aggregate(numbers, start, lambda state, k: add(state, k, items))["found"])

    return _let(items, all_blocks)


def _found(text: Column, kind: str) -> Column:
    """Places of a shape in ``text``, in code points, with the 24 characters before each."""
    searched = F.regexp_replace(text, _LOOSE, "\n") if kind == "card" else text
    shape = F.lit(SHAPES[kind])
    parts = F.arrays_zip(
        F.split(searched, SHAPES[kind], -1).alias("gap"), F.regexp_extract_all(searched, shape, F.lit(0)).alias("value")
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(
            start.alias("start"), end.alias("end"), part["value"].alias("value"), F.right(part["gap"], F.lit(24)).alias("before")
        )
        holds = part["value"].isNotNull() & _checked(kind, part["value"])  # only these lengthen the array
        found = F.when(holds, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def block(at: Column, found: Column, parts: Column) -> Column:
        return F.aggregate(parts, F.struct(at.alias("at"), found.alias("found")), add)

    return F.when(text.rlike(HINTS[kind]), _in_turn(parts, block, _SPAN)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _votes(span: Column) -> list[Column]:
    """Labelers of a token that might be a credential: its form, a list of names, and what surrounds it."""
    value, before = span["value"], span["before"]
    return [
        value.rlike(r"^(?:[A-Z]{4}[A-Z0-9]{16}|[0-9a-f]{16,}|[A-Za-z]{2,4}[0-9][A-Za-z0-9]{20,})\z"),
        F.lower(before).rlike(rf"(?:{'|'.join(SECRET_NAMES)})[^A-Za-z0-9]*\z"),
        before.rlike("[=:\"'] ?\\z"),
        value.rlike("(?:[0-9]+[A-Za-z]+){3}"),
    ]


def _features(span: Column) -> list[Column]:
    """What the final classifier looks at: the token alone and the character before it."""
    value = span["value"]
    return [
        F.length(value) >= 18,
        value.rlike("[A-Z]") & value.rlike("[a-z]"),
        value.rlike(r"^[0-9a-f]+\z"),
        value.rlike(r"^[A-Z0-9]+\z"),
        value.rlike("(?:[0-9]+[A-Za-z]+){2}"),
        span["before"].rlike("[=:\"']\\z"),
    ]


def _mask(conditions: list[Column]) -> Column:
    return sum((c.cast("int") * (1 << k) for k, c in enumerate(conditions)), F.lit(0))


def _bits(mask: int, count: int) -> list[int]:
    return [mask >> k & 1 for k in range(count)]


def reliabilities(counts: dict[int, int], voters: int, rounds: int = 100) -> dict[int, float]:
    """Probability of a true case for each combination of votes, from how often each occurs.

    Expectation-maximisation over two classes in which the labelers vote
    independently, started from the share of votes in favour.
    """
    true = {m: (sum(_bits(m, voters)) + 0.5) / (voters + 1) for m in counts}
    for _ in range(rounds):
        share, likely = {}, {}
        for side in (0, 1):
            weight = {m: n * (true[m] if side else 1 - true[m]) for m, n in counts.items()}
            total = sum(weight.values())
            share[side] = total + 1
            likely[side] = [(sum(w for m, w in weight.items() if m >> k & 1) + 1) / (total + 2) for k in range(voters)]
        for m in counts:
            odds = [share[0], share[1]]
            for side in (0, 1):
                for k, voted in enumerate(_bits(m, voters)):
                    odds[side] *= likely[side][k] if voted else 1 - likely[side][k]
            true[m] = odds[1] / sum(odds)
    return true


def span_weights(examples: list[tuple[int, float, int]], features: int, rounds: int = 400) -> list[float]:
    """Logistic weights (the first is the intercept) from (features, probability, count) rows."""
    weights, total = [0.0] * (features + 1), sum(n for *_, n in examples) or 1
    for _ in range(rounds):
        slope = [0.002 * w for w in weights]
        for mask, true, n in examples:
            inputs = [1, *_bits(mask, features)]
            error = 1 / (1 + exp(-sum(w * x for w, x in zip(weights, inputs)))) - true
            slope = [s + error * n / total * x for s, x in zip(slope, inputs)]
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def learn_secrets(documents: DataFrame, text_column: str = "text") -> list[float]:
    """Weights of the classifier for credentials, learnt from all ``documents`` without labels."""
    span = F.col("span")
    tokens = documents.select(F.explode(_found(F.col(text_column), "secret")).alias("span"))
    rows = tokens.groupBy(_mask(_votes(span)).alias("votes"), _mask(_features(span)).alias("features")).count().collect()
    counts: dict[int, int] = {}
    for r in rows:
        counts[r["votes"]] = counts.get(r["votes"], 0) + r["count"]
    true = reliabilities(counts, voters=4)
    return span_weights([(r["features"], true[r["votes"]], r["count"]) for r in rows], features=6)


def find_spans(text: Column, weights: list[float]) -> Column:
    """All personal data in ``text``: an array of start, kind_no, end and kind, by start.

    Places are in code points, the end exclusive.  Kinds may overlap.  Empty for a null text.
    """

    def secret(span: Column) -> Column:
        return sum((f.cast("int") * F.lit(w) for f, w in zip(_features(span), weights[1:])), F.lit(weights[0])) > 0

    def labelled(number: int, kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"], F.lit(number).alias("kind_no"), s["end"], F.lit(kind).alias("kind"))

    kinds = []
    for number, kind in enumerate(SHAPES):
        spans = _found(text, kind)
        kinds.append(F.transform(F.filter(spans, secret) if kind == "secret" else spans, labelled(number, kind)))
    none = F.array().cast("array<struct<start: int, kind_no: int, end: int, kind: string>>")
    return F.when(text.rlike("[0-9@]"), F.array_sort(F.concat(*kinds))).otherwise(none)


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind in brackets.

    Spans that overlap become one, named after the first.  Null texts stay null
    and all other columns stay as they are.
    """
    text = F.col(text_column)

    def block(at: Column, found: Column, spans: Column) -> Column:
        # the stretch of text that these spans cover is cut out once, and their gaps from it
        reach = F.greatest(at, F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0)))

        def add(state: Column, span: Column, stretch: Column) -> Column:
            gap = F.substring(stretch, state["at"] - at + 1, span["start"] - state["at"])
            part = F.when(span["start"] >= state["at"], F.concat(gap, F.lit("["), span["kind"], F.lit("]"))).otherwise("")
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["found"], F.array(part)).alias("found")
            )

        start = F.struct(at.alias("at"), found.alias("found"))
        return _let(F.substring(text, at + 1, reach - at), lambda t: F.aggregate(spans, start, lambda a, s: add(a, s, t)))

    def all_spans(spans: Column) -> Column:
        last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
        return F.concat(F.array_join(_in_turn(spans, block, "string"), ""), F.substring(text, last + 1, F.length(text)))

    spans = find_spans(text, learn_secrets(documents, text_column))
    return documents.withColumn(text_column, F.when(text.rlike("[0-9@]"), _let(spans, all_spans)).otherwise(text))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = common.documents(spark, tables_dir)
    spans = find_spans(F.col("text"), learn_secrets(documents))
    found = common.written(documents.select("doc_id", spans.alias("found")), "personal-data")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = found.withColumn("found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))
    base = F.filter("found", lambda s: s["kind"] != "secret")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in list(SHAPES)[:4]]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
