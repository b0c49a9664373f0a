"""Personal data in texts: found by strict formats, extended by boosted trees.

Strict patterns with their checks (address ranges, card checksums, digit
counts) find what is certain.  People also write card numbers with a typo,
phone numbers without a country code and addresses as "name at host dot com".
Loose patterns propose such spans, and boosted trees judge them by format and
context.  The trees learn from the strict finds: a loose span that meets one
is a positive example.  What the strict rule itself decides by is kept from
them, so they score how much a span looks like personal data otherwise.  Per
kind, the threshold is the lowest that is surely precise on held-out documents.

Features are coarse, so all spans fall into a few thousand cells.  The corpus
is counted per cell, the trees are fitted on the cells, and what remains to do
for a text is to look up the cells of its spans.  Everything runs in the JVM,
and no text is ever shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import read_table, written

KINDS = ["email", "ip", "card", "phone"]
# A loose span is redacted if at least this share of its like are personal data, at 90% confidence.
PRECISION = 0.95
_CONFIDENCE = 1.28

# Strict formats.  The look-behinds only skip starts from which the pattern would fail
# anyway, and possessive repeats never back up, so long runs cost linear time.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Loose formats.
_AT, _DOT = r"(?:@|\x20?[(\[]at[)\]]\x20?|\x20at\x20)", r"(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)"
_LOOSE = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\x20?[.,:]\x20?[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20./-]{0,2}[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){7,14}(?![0-9])",
}
# What a text must hold to have any match; most texts hold none of it and are passed over.
_STRICT_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
_LOOSE_NEEDS = {"email": r"@|[(\[\x20]at[)\]\x20]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
_CUES = {
    "email": "(?i)mail|contact|write",
    "ip": "(?i)ip|host|server|address",
    "card": "(?i)card|visa|credit|pay|tarjeta|karte|carte",
    "phone": "(?i)tel|phone|call|mobile|fax|cell",
}
# Noncharacters that bracket a match.  Where a text holds them already, they are read as another one.
_OPEN, _CLOSE, _OTHER = "﷐", "﷑", "﷒"
_CONTEXT = 24
# Step widths of scans and searches in arrays.
_POWERS = [2**i for i in range(31)]
# Texts are cut from chunks of this many code points, as finding a place in a string takes a walk from its start.
_CHUNK = 4096
# Features of a loose span and the number of values of each.
_FEATURES = {"kind": 4, "digits": 21, "groups": 6, "brackets": 2, "spaced": 2, "cue": 2, "attached": 2}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often it is used, also inside other lambdas."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine) -> Column:
    """`values` combined from the first to each one; distances double, so n values take n log n steps."""
    distances = F.filter(F.lit(_POWERS), lambda d: d < F.size(values))
    return F.aggregate(distances, values, lambda sofar, d: F.transform(
        sofar, lambda value, i: F.when(i < d, value).otherwise(combine(value, F.get(sofar, i - d)))))


def _matches(text: Column, pattern: str, needs: str) -> Column:
    """(start, end, value, before, after) of every match, in code points, from left to right."""
    none = "array<struct<start:int,end:int,value:string,before:string,after:string>>"

    def rest(part: Column) -> Column:
        return F.substring_index(part, _CLOSE, -1)

    def describe(parts: Column, starts: Column) -> Column:
        """Each part but the first is a match, its closing mark and the text up to the next match."""
        def match(part: Column, i: Column) -> Column:
            value, start = F.substring_index(part, _CLOSE, 1), F.get(starts, i)
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                            F.right(rest(F.get(parts, i)), F.lit(_CONTEXT)).alias("before"),
                            F.left(rest(part), F.lit(1)).alias("after"))

        return F.transform(F.slice(parts, F.lit(2), F.size(parts)), match)

    def collect(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part, i: F.length(part) - F.when(i == 0, 0).otherwise(1))
        return _let(_let(lengths, lambda own: _running(own, lambda a, b: a + b)), lambda starts: describe(parts, starts))

    marked = F.regexp_replace(text, pattern, f"{_OPEN}$0{_CLOSE}")
    return F.when(text.contains(needs) if needs == "@" else text.rlike(needs), _let(F.split(marked, _OPEN), collect)).otherwise(
        F.array().cast(none))


def _readable(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.when(text.contains(_OPEN) | text.contains(_CLOSE), F.translate(text, _OPEN + _CLOSE, _OTHER * 2)).otherwise(text)


def strict_spans(text: Column, kind: str) -> Column:
    """(start, end) of the certain finds of one kind."""
    def certain(match: Column) -> Column:
        value = match["value"]
        count = F.length(_digits(value))
        return {
            "email": F.lit(True),
            "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": count.between(16, 19) & F.call_function("luhn_check", _digits(value)),
            "phone": count.between(8, 15),
        }[kind]

    found = F.filter(_matches(text, _STRICT[kind], _STRICT_NEEDS[kind]), certain)
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))


def _meets(span: Column, others: Column) -> Column:
    """Whether `span` overlaps one of `others`, which are in order and apart from each other.

    Of those that start before the span's end only the last can reach it; halving steps find it.
    """
    steps = F.filter(F.lit(_POWERS[::-1]), lambda d: d <= F.size(others))
    before = F.aggregate(steps, F.lit(0), lambda n, d: F.when(
        F.get(others, n + d - 1)["start"] < span["end"], n + d).otherwise(n))
    return F.coalesce(F.get(others, before - 1)["end"] > span["start"], F.lit(False))


def loose_spans(text: Column, kind: str) -> Column:
    """(start, end, cell) of the proposals of one kind; the cell holds all features as one number."""
    def describe(match: Column) -> Column:
        value, digits = match["value"], F.length(_digits(match["value"]))
        features = {
            "kind": F.lit(KINDS.index(kind)),
            # A mail address has no typical number of digits, but its last label has a typical length.
            "digits": F.least(F.length(F.regexp_extract(value, "[A-Za-z0-9-]+$", 0)) if kind == "email" else digits, F.lit(20)),
            "groups": F.least(F.size(F.split(value, "[^A-Za-z0-9]+")), F.lit(5)),
            "brackets": value.rlike(r"\([0-9]").cast("int"),
            "spaced": value.rlike(r"[0-9]\x20[0-9]").cast("int"),
            "cue": match["before"].rlike(_CUES[kind]).cast("int"),
            "attached": (match["before"].rlike(r"[\p{L}0-9=\"]$") | match["after"].rlike(r"[\p{L}0-9\"]")).cast("int"),
        }
        cell = reduce(lambda sofar, name: sofar * _FEATURES[name] + features[name], _FEATURES, F.lit(0))
        return F.struct(match["start"].alias("start"), match["end"].alias("end"), cell.alias("cell"))

    return F.transform(_matches(text, _LOOSE[kind], _LOOSE_NEEDS[kind]), describe)


def _share_at_least(right: float, seen: float) -> float:
    """Lower confidence bound (Wilson) of the share that `right` of `seen` examples stand for."""
    if not seen:
        return 0.0
    share, spread = right / seen, _CONFIDENCE**2 / seen
    return (share + spread / 2 - (spread * (share * (1 - share) + spread / 4)) ** 0.5) / (1 + spread)


def learn_cells(docs: DataFrame) -> list[int]:
    """The cells whose loose spans are to be redacted, learned from all documents."""
    spark, text = docs.sparkSession, F.col("readable")

    def examples(kind: str) -> Column:
        return _let(strict_spans(text, kind), lambda strict: F.transform(loose_spans(text, kind), lambda span: F.struct(
            span["cell"].alias("cell"), _meets(span, strict).alias("real"))))

    counted = written(
        docs.select(_readable(F.col("text")).alias("readable"), (F.xxhash64("text") % 3 == 0).alias("held_out"))
        .select("held_out", F.explode(F.concat(*map(examples, KINDS))).alias("example"))
        .groupBy("example.cell", "example.real", "held_out").agg(F.count("*").cast("double").alias("weight")), "cells")
    rest, columns = F.col("cell"), {}
    for name in reversed(_FEATURES):
        columns[name] = F.pmod(rest, F.lit(_FEATURES[name])).cast("double")
        rest = F.floor(rest / _FEATURES[name])
    described = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        counted.withColumns(columns).withColumn("label", F.col("real").cast("double")))
    fitted_on = described.where(~F.col("held_out"))
    if fitted_on.select("real").distinct().count() < 2:
        return []
    trees = GBTClassifier(maxIter=10, maxDepth=4, weightCol="weight", seed=5).fit(fitted_on.coalesce(1))
    # A few thousand cells at most, by the features' numbers of values.
    scored = (trees.transform(described).withColumn("chance", vector_to_array("probability")[1])
              .groupBy("kind", "chance").agg(
                  F.collect_set("cell").alias("cells"),
                  *(F.sum(F.when(F.col("held_out") & (F.col("real") == real), F.col("weight")).otherwise(0)).alias(name)
                    for name, real in (("right", True), ("wrong", False)))).collect())
    chosen: list[int] = []
    for kind in range(len(KINDS)):
        right = wrong = 0
        cells, safe = [], 0
        for row in sorted((r for r in scored if r["kind"] == kind), key=lambda r: -r["chance"]):
            right, wrong, cells = right + row["right"], wrong + row["wrong"], cells + row["cells"]
            if _share_at_least(right, right + wrong) >= PRECISION:
                safe = len(cells)
        chosen += cells[:safe]
    return chosen


def _in_cells(spans: Column, cells: list[int]) -> Column:
    return F.transform(F.filter(spans, lambda span: span["cell"].isin(cells)),
                       lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")))


def _found(text: Column, kind: str, cells: list[int]) -> Column:
    """`strict` spans of one kind, and `spans`: these and the loose ones in chosen cells that touch none of them."""
    own = [c for c in cells if c // _cells_per_kind() == KINDS.index(kind)]

    def extend(strict: Column) -> Column:
        if not own:
            return F.struct(strict.alias("strict"), strict.alias("spans"))
        extra = F.filter(_in_cells(loose_spans(text, kind), own), lambda e: ~_meets(e, strict))
        return F.struct(strict.alias("strict"), F.array_sort(F.concat(strict, extra)).alias("spans"))

    return _let(strict_spans(text, kind), extend)


def _cells_per_kind() -> int:
    return reduce(lambda a, b: a * b, _FEATURES.values()) // _FEATURES["kind"]


def find_personal_data(docs: DataFrame, cells: list[int]) -> DataFrame:
    """`docs` with `strict` and `spans`: arrays of (kind, start, end), by kind and then start.

    Positions are code points, the end exclusive.  `spans` holds all of
    `strict` and the loose finds that touch none of its kind.  A null text
    holds nothing, repeated rows are searched row by row, an empty table stays
    empty, and other columns pass through, except that `strict` and `spans`
    are replaced.
    """
    labelled = lambda spans, kind: F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows = docs.drop("strict", "spans").select(F.struct("*").alias("row"), _readable(F.col("text")).alias("readable"))
    rows = rows.select("row", *(_found(F.col("readable"), k, cells).alias(k) for k in KINDS))
    return rows.select("row.*", *(F.concat(*(labelled(F.col(k)[name], k) for k in KINDS)).alias(name)
                                  for name in ("strict", "spans")))


def redact(docs: DataFrame, cells: list[int]) -> DataFrame:
    """`docs` with every span of personal data in `text` replaced by its kind, as in "[email]".

    Spans that overlap are replaced together, by the kind that starts first.
    """
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK}}}"), F.lit(0))

    def between(chunks: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / _CHUNK).cast("int"), F.floor(end / _CHUNK).cast("int")
        return F.substring(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""), start % _CHUNK + 1, end - start)

    def replace(chunks: Column, spans: Column, reached: Column) -> Column:
        """`reached` holds how far the spans up to each one reach."""
        def piece(span: Column, i: Column) -> Column:
            at = F.when(i == 0, 0).otherwise(F.get(reached, i - 1))
            return F.when(span["start"] < at, "").otherwise(
                F.concat(between(chunks, at, span["start"]), F.lit("["), span["kind"], F.lit("]")))

        tail = between(chunks, F.element_at(reached, -1), F.length("text"))
        return F.concat(F.array_join(F.transform(spans, piece), ""), tail)

    pieces = _let(chunks, lambda chunks: _let(ordered, lambda spans: _let(
        _let(F.transform(spans, lambda s: s["end"]), lambda ends: _running(ends, F.greatest)),
        lambda reached: replace(chunks, spans, reached))))
    found = find_personal_data(docs, cells)
    return found.withColumn("text", F.when(F.size("spans") > 0, pieces).otherwise(F.col("text"))).select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the certain finds per kind in every document, their digest, and all spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_cells(docs)).select("doc_id", "strict", "spans")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
