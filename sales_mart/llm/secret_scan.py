"""Find credentials in texts with a trigram inverted index.

Every rule's pattern is turned into a Boolean query over three-letter
sequences that any match must contain. Postings (trigram, text) of exactly the
trigrams that some rule asks for are intersected to find candidate texts, and
only those are searched with the pattern. A rule whose pattern has no
mandatory trigram searches every text.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_mart.llm.texts import match_spans

# Most alternatives spelled out for one stretch of a pattern.
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the length that group ``group`` of a match must reach."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


ASSIGN = Rule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    12,
    2,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 18)
# A run of hexadecimal digits always matches whole, so the pattern itself can ask for the length.
HEX = Rule("hex", r"[0-9a-f]{16,}", 16)
BASE_RULES = (ASSIGN, ACCESS, HEX)
# Formats that issuers document: private key blocks, code-hosting and chat tokens, signed web tokens.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
ALL_RULES = BASE_RULES + ISSUER_RULES


def _exact(items) -> set[str] | None:
    """Every lower-cased text that a parsed pattern matches, or None if they can't be listed."""
    found = {""}
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            step = {chr(arg).lower()}
        elif name == "SUBPATTERN":
            step = _exact(arg[-1])
        elif name == "BRANCH":
            parts = [_exact(branch) for branch in arg[1]]
            step = None if None in parts else set().union(*parts)
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
            step = {chr(code).lower() for _, code in arg}
        elif name == "MAX_REPEAT" and arg[1] == 1:
            step = _exact(arg[2])
            step = step and step | ({""} if arg[0] == 0 else set())
        elif name == "MAX_REPEAT" and arg[0] == arg[1] and arg[0] <= 8:
            step = _exact(list(arg[2]) * arg[0])
        else:
            step = None
        if step is None or len(found) * len(step) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, step)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams that every match of a pattern contains, lower-cased.

    A list of clauses that must all hold; a clause is a list of alternatives,
    each a set of trigrams that occur together. An empty list means that the
    pattern has no mandatory trigram.
    """
    clauses, run = [], []

    def close():
        texts = _exact(run) or {""}
        run.clear()
        if min(map(len, texts)) >= 3:
            sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))

    for item in re._parser.parse(pattern):
        if _exact([*run, item]) is None:
            close()
        if _exact([item]) is not None:
            run.append(item)
    close()
    return clauses


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row (trigram, text_key) per wanted trigram and text that holds it.

    ``texts`` has ``text_key`` and ``text``. Case does not count.
    """
    low = texts.select("text_key", F.lower("text").alias("low"))
    held = F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams])
    return low.select("text_key", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(texts: DataFrame, rules) -> DataFrame:
    """Texts that may match a rule: one row per ``text_key`` with the ``kinds`` to search for.

    Intersects the postings of each alternative's trigrams; every clause of a
    rule needs one complete alternative.
    """
    spark = texts.sparkSession
    wanted = [
        (rule.kind, len(query), clause, alternative, len(grams), gram)
        for rule in rules
        for query in [trigram_query(rule.pattern)]
        for clause, alternatives in enumerate(query)
        for alternative, grams in enumerate(alternatives)
        for gram in sorted(grams)
    ]
    lists = spark.createDataFrame(
        wanted, "kind string, clauses int, clause int, alternative int, needed int, trigram string"
    )
    postings = trigram_postings(texts, sorted({row[-1] for row in wanted}))
    # The lists are as long as the rules, whatever the texts hold.
    return (
        postings.distinct()
        .join(F.broadcast(lists), "trigram")
        .groupBy("text_key", "kind", "clauses", "clause", "alternative", "needed")
        .count()
        .where("count = needed")
        .groupBy("text_key", "kind", "clauses")
        .agg(F.count_distinct("clause").alias("met"))
        .where("met = clauses")
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _verified(rule: Rule, text: Column, place: int) -> Column:
    """A rule's spans in a text: matches that are long enough."""
    return F.transform(
        F.filter(
            match_spans(text, rule.pattern),
            lambda m: F.length(F.regexp_extract(m["match"], rule.pattern, rule.group)) >= rule.min_length,
        ),
        lambda m: F.struct(m["start"], F.lit(place).alias("place"), m["end"], F.lit(rule.kind).alias("kind")),
    )


def find_secrets(docs: DataFrame, rules=ALL_RULES, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: an array of (start, place, end, kind) by start, then rule order.

    ``start`` and ``end`` count code points, end exclusive; ``place`` is the
    rule's position in ``rules``. All columns of ``docs`` are kept inside the
    struct ``doc``, so that no name clashes. A null text counts as empty and
    has no secrets; repeated rows and null ids each keep their own row.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    if indexed:
        rows = rows.join(candidates(rows.select("text_key", "text"), indexed), "text_key", "left")
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string>>")
    found = [
        F.when(F.array_contains("kinds", rule.kind), _verified(rule, F.col("text"), place)).otherwise(none)
        if rule in indexed
        else _verified(rule, F.col("text"), place)
        for place, rule in enumerate(rules)
    ]
    return rows.select("doc", F.array_sort(F.concat(none, *found)).alias("secrets"))
