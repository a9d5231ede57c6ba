"""Secret scans with an incremental ledger of text versions.

Texts are addressed by their content. The ledger remembers which version of which rule has seen which content, so a
scan reads only new contents and, for contents it knows, only new or changed rules. Findings belong to a content and
are joined back to every document that holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.spans import matches
from kpiforge.session import checkpointed


@dataclass(frozen=True)
class Rule:
    """A pattern for secrets. A match counts if its ``group`` has ``min_chars`` characters; raise ``version`` on change."""

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def label(self) -> str:
        return f"{self.name}@{self.version}"


#: Assignments of secrets, cloud access keys and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
#: Private key blocks, and tokens that services issue with a fixed beginning.
ISSUED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + ISSUED_RULES


class SecretLedger:
    """What has been scanned and found, as tables below a shared folder.

    ``scans`` names the finished scans; give it to a later session to go on. A scan that stops half-way is not in the
    list and is done again.
    """

    def __init__(self, spark: SparkSession, folder: str, scans: list[str] | None = None) -> None:
        self.spark, self.folder, self.scans = spark, folder, list(scans or [])

    def scan(self, contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> None:
        """Scan ``contents(blob, text)`` for what the ledger has not seen; equal blobs are read once."""
        labels = F.array(*[F.lit(rule.label) for rule in rules])
        if self.scans:
            seen = (self._read("seen").select("blob", F.explode("rules").alias("rule")).groupBy("blob")
                    .agg(F.collect_set("rule").alias("done")))
            todo = (contents.select("blob").distinct().join(seen, "blob", "left")
                    .select("blob", F.array_except(labels, F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
                    .filter("size(rules) > 0"))
            unseen = contents.join(todo, "blob").dropDuplicates(["blob"])
        else:
            unseen = contents.dropDuplicates(["blob"]).withColumn("rules", labels)
        path = f"{self.folder}/scan-{len(self.scans)}"
        wanted = {rule.name: F.array_contains("rules", rule.label) for rule in rules}
        found = matches(unseen.select(F.struct("blob", "rules").alias("at"), "text", "rules"), "at",
                        {rule.name: rule.pattern for rule in rules}, wanted)
        found.filter(self._counts(rules)).select("at.blob", self._label(rules).alias("rule"), "kind", "start", "end").write.parquet(
            f"{path}/findings")
        contents.select("blob").distinct().withColumn("rules", labels).write.parquet(f"{path}/seen")
        self.scans.append(path)

    def findings(self, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """``blob, kind, start, end`` found by the given rules in their present versions."""
        return (self._read("findings").filter(F.col("rule").isin([rule.label for rule in rules]))
                .select("blob", "kind", "start", "end"))

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{path}/{table}" for path in self.scans])

    @staticmethod
    def _counts(rules: tuple[Rule, ...]) -> Column:
        enough = F.lit(False)
        for rule in rules:
            part = F.regexp_extract("found", rule.pattern, rule.group) if rule.group else F.col("found")
            enough = F.when(F.col("kind") == rule.name, F.char_length(part) >= rule.min_chars).otherwise(enough)
        return enough

    @staticmethod
    def _label(rules: tuple[Rule, ...]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for rule in rules for x in (rule.name, rule.label)]), F.col("kind"))


def document_secrets(docs: DataFrame, ledger: SecretLedger, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of each document: ``doc_id, secrets`` (an array of ``kind, start, end``, in no order).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text is an empty one and has no secrets.
    Every row of ``docs`` gives a row, repeated ids included.
    """
    text = F.coalesce("text", F.lit(""))
    addressed = docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    ledger.scan(addressed.select("blob", "text"), rules)
    found = checkpointed(ledger.findings(rules).groupBy("blob").agg(F.collect_list(F.struct("kind", "start", "end")).alias("secrets")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return (addressed.select("doc_id", "blob").join(found, "blob", "left")
            .select("doc_id", F.coalesce("secrets", none).alias("secrets")))
