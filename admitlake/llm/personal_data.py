"""Personal data in texts: email and IP addresses, card and phone numbers.

Two layers find spans. Strict patterns with checks (number ranges, check digits)
find the certain ones. Loose patterns then propose whatever else looks like a
number or an address, and boosted trees judge each proposal by its format and the
words before it. The trees learn from the corpus itself: proposals that pass a
strict check are the positive examples, seen without the marks the check needs
(such as a leading ``+``), so a number in the same layout is found without them.
The negative examples are proposals known to be something else, such as dates and
numbers with a wrong check digit. What is neither teaches nothing, as it may well be
a phone number without its ``+``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

KINDS = ("email", "ip", "card", "phone")

# The possessive quantifiers and look-behinds change no match; they keep long runs of
# letters or digits from being scanned again from each of their characters.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "number": r"(?<![0-9A-Za-z])\+?\(?[0-9][\x20().0-9/-]{5,}[0-9](?![0-9A-Za-z])",
    "address": r"(?:(?<![^\s@])|\G)[^\s@]++@[^\s@]++",
}
# Characters without which a text has no match, cheap to look for.
NEEDED = {"email": "@", "ip": ".", "phone": "+", "address": "@"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_CONTEXT_CHARS = 24
# Elements taken together when places are summed up, and characters in one page of a text.
_BLOCK = 128
_PAGE = 4096

# A day, perhaps with the hour after it, or a range of years.
DATE = (r"^(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:[0-9]{4}|[0-9]{2}))(?:\x20[0-9]{1,2})?$"
        r"|^(?:1[5-9]|20)[0-9]{2}\x20?[-/]\x20?(?:1[5-9]|20)[0-9]{2}$")
ITEM_WORD = r"\b(?:id|order|item|page|invoice|isbn)\W*(?:(?:no|nr|number)\W*)?$"

FEATURES = ("digits", "groups", "longest_group", "spaces", "dots", "dashes", "brackets", "at_signs",
            "check_digit", "after_contact_word", "after_number_word")
TREES = 10
DEPTH = 3
PRECISION = 0.99

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


class SpanModel(NamedTuple):
    """Boosted trees as nested (feature, limit, low, high) tuples with weights, and the score a span needs."""

    trees: list
    threshold: float


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, even where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def before_each(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of numbers all those before it combined, starting with 0.

    Works on blocks, so that no long list is copied for every element.
    """
    def running(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(part, start, lambda done, x: F.struct(combine(done["all"], x).alias("all"),
                                                                 F.concat(done.before, F.array(done["all"])).alias("before")),
                           lambda done: done.before)

    def joined(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        return F.flatten(F.zip_with(blocks, running(whole), lambda block, start: F.transform(running(block), lambda x: combine(x, start))))

    firsts = lambda values: F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
    return _once(numbers, lambda values: _once(F.transform(firsts(values), lambda i: F.slice(values, i, _BLOCK)), joined))


def _matches(text: Column, name: str) -> Column:
    """All matches of the named pattern from left to right: start, end (exclusive), value and the characters before."""
    pattern = (STRICT | LOOSE)[name]
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair.gap)
        return F.struct(start.alias("start"), (start + F.length(pair.value)).alias("end"), pair.value.alias("value"),
                        F.lower(F.right(pair.gap, F.lit(_CONTEXT_CHARS))).alias("before"))

    def placed(pairs: Column) -> Column:
        sizes = F.transform(pairs, lambda pair: F.length(pair.gap) + F.length(pair.value))
        return F.zip_with(pairs, before_each(sizes, lambda a, b: a + b), span)

    possible = F.regexp_like(text, F.lit(pattern))
    if name in NEEDED:
        possible = F.contains(text, F.lit(NEEDED[name])) & possible
    # The text after the last match has no value.
    found = _once(F.filter(pairs, lambda pair: pair.value.isNotNull()), placed)
    return F.when(possible, found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string,before:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """The certain spans (kind, start, end) of a text, by kind as in ``KINDS`` and then by start."""
    def spans(kind: str) -> Column:
        certain = F.filter(_matches(text, kind), lambda m: _is_valid(kind, m.value))
        return F.transform(certain, lambda m: F.struct(F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end")))

    return F.concat(*map(spans, KINDS))


def _proposals(text: Column) -> Column:
    """What the loose patterns find, with the features the trees use."""
    def describe(m: Column) -> Column:
        count = lambda pattern: F.regexp_count(m.value, F.lit(pattern)).cast("double")
        features = {
            "digits": F.length(_digits(m.value)).cast("double"), "groups": count("[0-9]+"),
            "longest_group": F.array_max(F.transform(F.split(m.value, "[^0-9]+"), F.length)).cast("double"),
            "spaces": count(" "), "dots": count(r"\."), "dashes": count("-"), "brackets": count(r"[()]"),
            "at_signs": count("@"), "check_digit": F.call_function("luhn_check", _digits(m.value)).cast("double"),
            "after_contact_word": F.regexp_like(m.before, F.lit(r"(?:phone|tel|call|fax|mobile|mail|contact)\W*$")).cast("double"),
            "after_number_word": F.regexp_like(m.before, F.lit(r"(?:no|nr|number|id|order|item|page)\W*$")).cast("double"),
        }
        return F.struct(m.start.alias("start"), m.end.alias("end"), m.value.alias("value"), m.before.alias("before"),
                        *[F.coalesce(features[f], F.lit(0.0)).alias(f) for f in FEATURES])

    return F.transform(F.concat(*[_matches(text, name) for name in LOOSE]), describe)


def _label(p: Column) -> Column:
    """1 for a proposal that is a certain span, 0 for one known to be something else, null if it may be either."""
    def is_like(kind: str) -> Column:
        return F.regexp_like(p.value, F.lit(f"^(?:{STRICT[kind]})$"))

    certain = reduce(lambda a, b: a | b, [is_like(kind) & _is_valid(kind, p.value) for kind in KINDS])
    # Local phone numbers have seven digits or more, and the longest cards 19.
    other_number = (~p.digits.between(7, 19) | ((p.digits > 15) & (p.check_digit == 0)) | is_like("ip")
                    | F.regexp_like(p.value, F.lit(DATE)) | F.regexp_like(p.before, F.lit(ITEM_WORD)))
    other = F.when(p.at_signs > 0, ~F.regexp_like(p.value, F.lit(STRICT["email"]))).otherwise(other_number)
    return F.when(certain, 1.0).when(other, 0.0)


def labelled_proposals(docs: DataFrame) -> DataFrame:
    """How often (``n``) each combination of features and label occurs among the proposals from all texts of ``docs``.

    The features are small counts, so the combinations stay few however long the corpus is.
    The proposals are split by hash into those of the ``first_half`` and the others.
    """
    first_half = F.xxhash64("p.value", "p.start") % 2 == 0
    return (docs.select(F.explode(_proposals(F.col("text"))).alias("p"))
            .select(*[f"p.{f}" for f in FEATURES], _label(F.col("p")).alias("label"), first_half.alias("first_half"))
            .filter("label IS NOT NULL").groupBy(*FEATURES, "label", "first_half").agg(F.count(F.lit(1)).cast("double").alias("n")))


def fit_spans(docs: DataFrame) -> SpanModel | None:
    """Train the trees on all labelled proposals from the texts of ``docs``, and set the threshold by all of them.

    For the threshold each half of the proposals is scored by trees that learned from the
    other half, so none is judged by trees that know it. It is the lowest score such that
    there and at every higher one ``PRECISION`` of the proposals are certain spans. Without
    examples of both kinds in each half, or if no threshold is that precise, there is no
    model and only strict spans are found.
    """
    examples = materialize(labelled_proposals(docs), "span-examples")
    if examples.select("first_half", "label").distinct().count() < 4:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="n")
    halves = vectors.filter("first_half"), vectors.filter("NOT first_half")
    scored = trees.fit(halves[0]).transform(halves[1]).unionByName(trees.fit(halves[1]).transform(halves[0]))
    scores = (scored.groupBy(F.floor(vector_to_array("probability")[1] * 100).alias("percent"))
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).orderBy(F.desc("percent")).collect())
    threshold = None
    for row in scores:
        if row.right < PRECISION * row.n:
            break
        threshold = row.percent / 100
    if threshold is None:
        return None
    model = trees.fit(vectors)
    return SpanModel([(weight, _read_tree(tree.toDebugString)) for weight, tree in zip(model.treeWeights, model.trees)], threshold)


def _read_tree(description: str) -> float | tuple:
    """Turn the printed form of a regression tree into nested tuples."""
    lines = iter(description.splitlines()[1:])

    def node() -> float | tuple:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            return float(line.removeprefix("Predict:"))
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)
        return FEATURES[int(feature)], float(limit), low, node()

    return node()


def _score(proposal: Column, model: SpanModel) -> Column:
    """The trees' probability that a proposal is personal data."""
    def value(node: float | tuple) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, limit, low, high = node
        return F.when(proposal[feature] <= limit, value(low)).otherwise(value(high))

    margin = reduce(lambda a, b: a + b, [value(tree) * weight for weight, tree in model.trees])
    return 1 / (1 + F.exp(-2 * margin))


def replace_spans(text: Column, spans: Column, replacement: Callable[[Column, Column], Column]) -> Column:
    """The text with every span (sorted by start) replaced; of overlapping spans the later adds nothing of its own but its end.

    Characters are looked up in pages of the text, as finding a place in a long text means
    reading it from its start.
    """
    def cut(pages: Column, start: Column, end: Column) -> Column:
        page = lambda at: F.floor(at / _PAGE).cast("int")
        inside = lambda at, size: F.substring(F.coalesce(F.get(pages, page(at)), F.lit("")), at % _PAGE + 1, size)
        tail, head = inside(start, F.lit(_PAGE)), F.substring(F.coalesce(F.get(pages, page(end)), F.lit("")), F.lit(1), end % _PAGE)
        between = F.array_join(F.slice(pages, page(start) + 2, F.greatest(page(end) - page(start) - 1, F.lit(0))), "")
        return F.when(end <= start, "").when(page(start) == page(end), inside(start, end - start)).otherwise(F.concat(tail, between, head))

    def rebuilt(both: Column) -> Column:
        pages, spans = both.pages, both.spans
        latest = before_each(F.transform(spans, lambda span: span.end), lambda a, b: F.greatest(a, b))
        parts = F.zip_with(spans, latest, lambda span, at: F.concat(
            cut(pages, at, span.start), F.when(span.end > at, replacement(span, F.greatest(span.start, at))).otherwise("")))
        return F.concat(F.array_join(parts, ""), cut(pages, F.array_max(F.transform(spans, lambda span: span.end)), F.length(text)))

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(_once(F.struct(pages.alias("pages"), spans.alias("spans")), rebuilt))


def _by_start(spans: Column) -> Column:
    return F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))),
                       lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Add ``strict_spans`` and ``model_spans`` (arrays of kind, start, end in characters) to ``docs``.

    A model span never overlaps a strict one. A null text has no spans. Existing
    columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("strict_spans", strict_spans(text))
    if model is None:
        return docs.withColumn("model_spans", F.array().cast(SPAN_TYPE))
    rest = replace_spans(text, _by_start(F.col("strict_spans")),
                         lambda span, start: F.repeat(F.lit("\n"), span.end - start))
    chosen = F.filter(_proposals(F.col("_rest")), lambda p: _score(p, model) >= model.threshold)
    kind = lambda p: (F.when(p.at_signs > 0, "email").when((p.dots == 3) & (p.groups == 4) & (p.spaces == 0), "ip")
                      .when(p.digits > 15, "card").otherwise("phone"))
    spans = F.transform(chosen, lambda p: F.struct(kind(p).alias("kind"), p.start.alias("start"), p.end.alias("end")))
    return docs.withColumn("_rest", rest).withColumn("model_spans", spans.cast(SPAN_TYPE)).drop("_rest")


def redact(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, such as ``[email]``; null stays null.

    All other columns stay as they are, whatever their names.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("document"), "text"), model)
    found = found.withColumn("spans", _by_start(F.concat("strict_spans", "model_spans")))
    clean = replace_spans(F.col("text"), F.col("spans"), lambda span, start: F.concat(F.lit("["), span.kind, F.lit("]")))
    return found.select(*[clean.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
