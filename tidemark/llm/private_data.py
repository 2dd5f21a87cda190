"""Personal data in texts: fixed formats, and spans that boosted trees find alike."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

#: Formats that always count. Runs never give back characters, and start where the run before them ends.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser formats whose matches are only candidates.
CANDIDATES = {
    "email": r"(?<![^\s<>\"'@])[^\s<>\"'@]++(?:@|\x20?[\[(](?:at|AT)[\])]\x20?)[^\s<>\"'@]++",
    "ip": r"(?<![0-9])[0-9]{1,4}+(?:[.,:_]\x20?[0-9]{1,4}+){3}+",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[\x20._-]{0,2}+[0-9]){12,21}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])(?:\+|00|\()?+[0-9](?:[\x20()./-]{0,3}+[0-9]){6,14}+(?![0-9A-Za-z])",
}
#: Words before a span that speak for personal data.
CUES = r"(?i)(?:mail|phone|tel|call|fax|mobile|card|visa|account|contact|ip|host|address)\W*(?:\w+\W+)?$"
SPANS = "array<struct<kind:string,start:int,end:int,match:string,before:string,after:string>>"
FOUND = "array<struct<kind:string,start:int,end:int,match:string>>"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Texts without any of these hold no candidate of any kind.
TRIGGER = r"@|[\[(](?:at|AT)[\])]|\+[0-9]|[0-9][\x20()./,:_-]{0,3}[0-9]"
_STEP = 256


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as one expression over a candidate's features, and the least score per kind."""

    score: Callable[[Column], Column] | None
    thresholds: dict[str, float]


def _cumulated(values: Column) -> Column:
    empty = F.array().cast("array<int>")
    return F.aggregate(values, empty, lambda sums, x: F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + x))


def _running_totals(values: Column) -> Column:
    """Running totals of an array, block by block so that long arrays are not copied for each element."""
    blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(_STEP)), lambda first: F.slice(values, first, F.lit(_STEP)))
    sums = F.transform(blocks, _cumulated)
    before = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, x: total + x))
    shifts = F.slice(F.concat(F.array(F.lit(0)), _cumulated(before)), F.lit(1), F.size(before))
    return F.flatten(F.zip_with(sums, shifts, lambda block, shift: F.transform(block, lambda x: x + shift)))


def _pieces(docs: DataFrame, text: str, pattern: str, found: str, between: str) -> DataFrame:
    """Add all matches of a pattern and the texts between them; a text without a match is one piece."""
    docs = docs.withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return docs.withColumn(between, F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array(F.col(text))))


def _spans(kind: str, found: str, between: str) -> Column:
    """Kind, start, end, match and surroundings of every match, in code points."""
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
    spans = F.transform(
        F.arrays_zip(_running_totals(steps).alias("end"), F.col(found).alias("match")),
        lambda span, i: F.struct(
            F.lit(kind).alias("kind"),
            (span["end"] - F.length(span["match"])).alias("start"),
            span["end"].alias("end"),
            span["match"].alias("match"),
            F.right(F.get(between, i), F.lit(24)).alias("before"),
            F.left(F.get(between, i + 1), F.lit(8)).alias("after"),
        ),
    )
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's format passes its numeric check."""
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        digits = F.reverse(_digits(match))
        weighted = F.transform(
            F.sequence(F.lit(1), F.length(digits)),
            lambda place: F.substr(digits, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1),
        )
        total = F.aggregate(weighted, F.lit(0), lambda total, x: total + x % 10 + F.floor(x / 10).cast("int"))
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _holds_format(kind: str, value: Column) -> Column:
    """Whether a text holds a valid match of a kind's format."""
    return F.exists(F.regexp_extract_all(value, F.lit(FORMATS[kind]), F.lit(0)), lambda match: _valid(kind, match))


def _features(span: Column) -> list[Column]:
    """Format and context of a candidate as numbers."""
    match, before, after = span["match"], span["before"], span["after"]
    kinds = [span["kind"] == kind for kind in FORMATS]
    marks = ("[0-9]", "[A-Za-z]", r"\.", r"[\x20-]", "[^A-Za-z0-9]", "[0-9]+", r"^\+", "^[3-6]", r"@[^.]+\.")
    counts = [F.regexp_count(match, F.lit(mark)) for mark in marks]
    context = [before.rlike(CUES), before.rlike(r"[\w.,+-]$"), after.rlike(r"^[\w+-]"), after.rlike(r"^[.,][0-9]")]
    return [value.cast("double") for value in (*kinds, *counts, F.length(match), *context)]


def _with_candidates(docs: DataFrame, text: str) -> DataFrame:
    """Add the matches of all loose formats as ``_candidates``, with their features."""
    lists = []
    for kind, pattern in CANDIDATES.items():
        docs = _pieces(docs, text, pattern, f"_{kind}", f"_{kind}_gaps")
        lists.append(_spans(kind, f"_{kind}", f"_{kind}_gaps"))
    described = F.transform("_candidates", lambda span: span.withField("features", F.array(*_features(span))))
    return docs.withColumn("_candidates", F.concat(*lists)).withColumn("_candidates", described)


def train(docs: DataFrame, text: str = "text", most: int = 5000, precision: float = 0.98, rounds: int = 10) -> SpanModel:
    """Learn what personal data looks like from about ``most`` documents.

    Candidates that hold a valid fixed format of their kind are the positive
    examples. The trees see format and context but not the numeric checks, so
    they also accept spans that only just miss a format. A quarter of these
    documents' candidates is kept from training. On them and the candidates of
    all other documents, each kind gets the least score from which on at least
    ``precision`` of the candidates are positive. Without examples of both sorts
    there is no model, and only fixed formats count.
    """
    share = most / max(1, docs.count())
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(TRIGGER))
    sampled = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000
    examples = materialize(_examples(texts.where(sampled)))
    learned = examples.where("not kept").withColumn("features", array_to_vector("values")).coalesce(1).cache()
    if learned.select("label").distinct().count() < 2:
        return SpanModel(None, {})
    model = GBTClassifier(maxIter=rounds, maxDepth=3, seed=3).fit(learned)
    learned.unpersist()
    trees = [(weight, tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]

    def score(features: Column) -> Column:
        values = [F.get(features, place) for place in range(model.numFeatures)]
        margin = sum((weight * _tree(root, values) for weight, root in trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    levels = (
        examples.where("kept")
        .unionByName(_examples(texts.where(~sampled)))
        .groupBy("kind", F.floor(score(F.col("values")) * 50).alias("level"))
        .agg(F.sum("label").alias("right"), F.count("*").alias("all"))
        .orderBy("kind", F.desc("level"))
        .collect()
    )
    thresholds: dict[str, float] = {}
    right, total = dict.fromkeys(FORMATS, 0.0), dict.fromkeys(FORMATS, 0)
    for row in levels:
        right[row["kind"]] += row["right"]
        total[row["kind"]] += row["all"]
        if right[row["kind"]] >= precision * total[row["kind"]]:
            thresholds[row["kind"]] = row["level"] / 50
    return SpanModel(score, thresholds)


def _examples(texts: DataFrame) -> DataFrame:
    """Kind, features and label of every candidate, and whether it is kept from training."""
    # An outer explode, for a plain one would filter by the candidates before it and so find them again.
    spans = _with_candidates(texts, "text").select(F.explode_outer("_candidates").alias("span")).where("span is not null")
    holds = F.coalesce(*(F.when(F.col("span.kind") == kind, _holds_format(kind, F.col("span.match"))) for kind in FORMATS))
    return spans.select(
        "span.kind",
        F.col("span.features").alias("values"),
        holds.cast("double").alias("label"),
        (F.pmod(F.xxhash64("span.match"), F.lit(4)) == 0).alias("kept"),
    )


def _tree(node: JavaObject, values: list[Column]) -> Column:
    """One regression tree as a nested condition."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), values)).otherwise(
        _tree(node.rightChild(), values)
    )


def _accepted(span: Column, model: SpanModel) -> Column:
    """Whether the model takes a candidate for personal data that no fixed format covers."""
    if model.score is None or not model.thresholds:
        return F.lit(False)
    least = F.coalesce(*(F.when(span["kind"] == kind, F.lit(value)) for kind, value in model.thresholds.items()), F.lit(2.0))
    held = [_holds_format(kind, span["match"]) for kind in FORMATS]
    return (model.score(span["features"]) >= least) & ~(held[0] | held[1] | held[2] | held[3])


def find_private_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``private_spans`` and ``learned_spans`` of every whole text.

    ``private_spans`` are the valid matches of the fixed formats, by kind in the
    order of :data:`FORMATS`, then by place; ``learned_spans`` are candidates
    that the model accepts and that overlap none of them. Each span has its
    ``kind``, ``start``, ``end`` (code points, end exclusive) and ``match``.
    A null text has no spans.
    """
    own = [name for name in docs.columns if name not in ("private_spans", "learned_spans")]
    docs = docs.select(F.struct(*own).alias("row"), F.when(F.col(text).rlike(TRIGGER), F.col(text)).otherwise("").alias("_text"))
    lists = []
    for kind, pattern in FORMATS.items():
        docs = _pieces(docs, "_text", pattern, f"_{kind}", f"_{kind}_gaps")
        lists.append(F.filter(_spans(kind, f"_{kind}", f"_{kind}_gaps"), lambda span: _valid(kind, span["match"])))
    docs = docs.withColumn("private_spans", F.concat(*lists)).select("row", "_text", "private_spans")
    learned = F.filter("_candidates", lambda span: F.when(_accepted(span, model), _apart(span)).otherwise(False))
    docs = _with_candidates(docs, "_text").withColumn("learned_spans", learned)
    return docs.select("row.*", *(_places(name).alias(name) for name in ("private_spans", "learned_spans")))


def _apart(span: Column) -> Column:
    """Whether a span overlaps none of the fixed formats' spans."""
    return ~F.exists("private_spans", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def _places(spans: str) -> Column:
    """Spans without their surroundings."""
    short = F.transform(spans, lambda span: F.struct(span["kind"], span["start"], span["end"], span["match"]))
    return short.cast(FOUND)


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Replace personal data by its kind, such as ``[EMAIL]``; null texts stay null.

    Fixed formats go first, one kind after the other, then what the model accepts.
    """
    own = docs.columns
    docs = docs.select(F.struct("*").alias("row"), F.when(F.col(text).rlike(TRIGGER), F.col(text)).otherwise("").alias("_text"))
    for kind, pattern in FORMATS.items():
        docs = _pieces(docs, "_text", pattern, "_found", "_gaps")
        docs = docs.withColumn("_text", _rebuilt(F.transform("_found", lambda match: _mark(kind, match, _valid(kind, match)))))
    for kind, pattern in CANDIDATES.items() if model.thresholds else ():
        docs = _pieces(docs, "_text", pattern, "_found", "_gaps")
        described = F.transform(_spans(kind, "_found", "_gaps"), lambda span: span.withField("features", F.array(*_features(span))))
        marked = F.transform(described, lambda span: _mark(kind, span["match"], _accepted(span, model)))
        docs = docs.withColumn("_text", _rebuilt(marked))
    return docs.select(*(F.when(F.length("_text") > 0, F.col("_text")).otherwise(F.col("row")[text]).alias(name) if name == text else F.col("row")[name].alias(name) for name in own))


def _mark(kind: str, match: Column, private: Column) -> Column:
    return F.when(private, F.lit(f"[{kind.upper()}]")).otherwise(match)


def _rebuilt(matches: Column) -> Column:
    """The text again, from the pieces between matches and what stands for the matches."""
    joined = F.array_join(F.flatten(F.zip_with("_gaps", matches, lambda gap, match: F.array(gap, F.coalesce(match, F.lit(""))))), "")
    return F.when(F.size("_found") > 0, joined).otherwise(F.col("_text"))
