"""Personal data in texts: exact patterns, and boosted trees over wider candidates.

Exact patterns find e-mail and IP addresses, payment cards and international phone numbers. Looser generators propose
further, overlapping spans, such as phone numbers without a country code. Gradient-boosted trees score these by format and
context. They learn from exact spans rewritten into looser forms, against the other candidates; a threshold set on held-out
rows decides which candidates are added.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.spans import matches
from kpiforge.session import checkpointed

# A possessive quantifier never gives characters back, which long runs would make slow; "\G" lets a match start right
# after the previous one.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "contact": r"(?<![^\s<>,;:\"'])[^\s@<>,;:\"']++(?:@|\x20?[\[(]at[\])]\x20?)[^\s@<>,;:\"']++",
    "number": r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
}
KINDS = [*EXACT, *GENERATORS]
_CUES = {"cue_mail": "mail|contact|write", "cue_phone": "phone|tel|call|mobile|fax", "cue_card": "card|visa|pay|iban",
         "cue_network": "ip|host|server|address"}


def _digits(text: str | Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the checksum of a string of digits is a multiple of ten, every second digit from the right doubled."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda digit, i: F.when(
        i % 2 == 1, F.get(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), F.try_to_number(digit, F.lit("9")).cast("int")))
        .otherwise(F.try_to_number(digit, F.lit("9")).cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, value: total + F.coalesce(value, F.lit(0))) % 10 == 0


def _holds(kind: str) -> Column:
    """The checks behind each exact pattern."""
    found, digits = F.col("found"), _digits("found")
    if kind == "ip":
        def small(part: Column) -> Column:
            short = F.ltrim(part, F.lit("0"))
            return (F.char_length(short) <= 3) & (F.lpad(short, 3, "0") <= "255")
        return F.forall(F.split(found, r"\."), small)
    if kind == "card":
        return F.when(F.char_length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def exact_and_proposed(docs: DataFrame) -> DataFrame:
    """All matches of exact patterns and generators; ``exact`` tells which are confirmed by an exact pattern."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    at = F.contains("text", F.lit("@"))
    found = matches(texts, "doc_id", EXACT | GENERATORS, {"email": at, "phone": F.contains("text", F.lit("+"))})
    exact = F.lit(False)
    for kind in EXACT:
        exact = F.when(F.col("kind") == kind, _holds(kind)).otherwise(exact)
    return found.withColumn("exact", exact)


def with_overlap(spans: DataFrame) -> DataFrame:
    """Add ``confirmed``: whether a span overlaps an exact one of the same document."""
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("exact"))
    reach = F.max(F.when(F.col("exact"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    upcoming = F.min(F.when(F.col("exact"), F.col("start"))).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return spans.withColumn("confirmed", F.coalesce(reach > F.col("start"), F.lit(False))
                            | F.coalesce(upcoming < F.col("end"), F.lit(False)))


def _features() -> dict[str, Column]:
    """Format of the candidate and words before it."""
    found, before = F.col("found"), F.lower("before")
    count = {"digits": "[0-9]", "letters": "[A-Za-z]", "dots": r"\.", "dashes": "-", "blanks": r"\s", "brackets": r"[()\[\]]"}
    features = {name: F.regexp_count(found, F.lit(pattern)) for name, pattern in count.items()}
    features |= {"chars": F.char_length(found), "plus": found.startswith("+"), "at": F.contains(found, F.lit("@")),
                 "groups": F.size(F.split(found, "[^0-9]+")), "in_word": before.rlike(r"[\w.-]$"),
                 "goes_on": F.col("after").rlike(r"^[\w-]"), "luhn": passes_luhn(_digits(found))}
    features |= {name: before.rlike(pattern) for name, pattern in _CUES.items()}
    return {name: value.cast("double") for name, value in features.items()}


def loosened(spans: DataFrame) -> DataFrame:
    """Exact e-mail addresses and phone numbers in forms that the exact patterns miss, with the text around them as it was."""
    draw = F.pmod(F.xxhash64("doc_id", "start"), F.lit(3))
    at = F.when(draw == 0, " [at] ").when(draw == 1, "(at)").otherwise(" (at) ")
    national = F.regexp_replace("found", r"^\+[0-9]{1,3}[\x20.-]*", "")
    local = F.when(national.startswith("("), national).otherwise(F.concat(F.lit("0"), national))
    number = F.when(draw == 0, F.substring("found", 2, 1000)).otherwise(local)
    loose = F.when(F.col("kind") == "email", F.replace("found", F.lit("@"), at)).otherwise(number)
    kind = F.when(F.col("kind") == "email", "contact").otherwise("number")
    return spans.filter(F.col("exact") & F.col("kind").isin("email", "phone")).withColumns({"found": loose, "kind": kind})


def accepted(candidates: DataFrame, examples: DataFrame, false_alarm_cost: float, trees: int) -> DataFrame:
    """The candidates that trees fitted on ``examples`` accept, whose ``personal`` is the label.

    Four fifths of all examples, told apart by hash, fit the trees. The threshold is the one that on all the rest has the
    largest share of personal examples found, less ``false_alarm_cost`` times the share of others accepted. Shares
    don't shift the threshold when some of the others are personal data too. With one label only there is nothing to learn
    and nothing is accepted.
    """
    assembler = VectorAssembler(inputCols=list(_features()), outputCol="features")
    draw = F.xxhash64("doc_id", "start", "kind")
    labelled = checkpointed(assembler.transform(examples.withColumns(_features()))
                            .select(F.col("personal").cast("double").alias("label"), "features", draw.alias("draw")))
    fit, held_out = (labelled.filter((F.pmod("draw", F.lit(5)) > 0) == fitted) for fitted in (True, False))
    if min(part.select("label").distinct().count() for part in (fit, held_out)) < 2:
        return candidates.filter(F.lit(False))
    model = GBTClassifier(maxIter=trees, maxDepth=3, maxBins=16, seed=1, checkpointInterval=-1).fit(fit)
    score = vector_to_array("probability")[1]
    steps = (model.transform(held_out).groupBy((F.floor(score * 100) / 100).alias("score"))
             .agg(F.sum("label").alias("personal"), F.sum(1 - F.col("label")).alias("others")))
    above, whole = Window.orderBy(F.desc("score")), Window.partitionBy()
    gain = (F.sum("personal").over(above) / F.sum("personal").over(whole)
            - false_alarm_cost * F.sum("others").over(above) / F.sum("others").over(whole))
    best = steps.select("score", gain.alias("gain")).orderBy(F.desc("gain"), F.desc("score")).first()
    if best["gain"] <= 0:
        return candidates.filter(F.lit(False))
    return assembler.transform(candidates.withColumns(_features())).transform(model.transform).filter(
        score >= best["score"]).select(*candidates.columns)


def personal_data(docs: DataFrame, false_alarm_cost: float = 3.0, trees: int = 8) -> DataFrame:
    """Personal data of each document: ``doc_id, spans`` (an array of ``kind, start, end, exact``, in no order).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Exact spans of different kinds may overlap; added ones
    overlap no exact span. A null or empty text has no spans. Rows that repeat an id must be equal.
    """
    spans = checkpointed(with_overlap(exact_and_proposed(docs)))
    proposed = spans.filter(F.col("kind").isin(list(GENERATORS)) & ~F.col("confirmed"))
    examples = loosened(spans).withColumn("personal", F.lit(True)).unionByName(proposed.withColumn("personal", F.lit(False)))
    added = accepted(proposed, examples, false_alarm_cost, trees)
    chosen = spans.filter("exact").select("doc_id", "kind", "start", "end", "exact").union(
        added.select("doc_id", "kind", "start", "end", "exact"))
    per_doc = chosen.groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "end", "exact")).alias("spans"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,exact:boolean>>")
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
