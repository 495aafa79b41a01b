"""Judge documents by the lines they share with others of their host.

Lines are normalised and hashed, the different documents that hold each line are
counted per host, lines above the limits are taken out, and documents that keep too
little of their text are rejected. Simple measures of each text reject the
plainly broken ones first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_mart.llm.texts import WORD_GAP, bind, words
from sales_mart.session import work_root

WINDOW = 8
# A line is common once this many different documents of its host hold it, and this share of them.
MIN_DOCUMENTS = 10
MIN_SHARE = 0.001
# Share of a document's words that must remain when common lines are gone.
MIN_KEPT = 0.3
# Near copies have at most this share of their words in lines of their own: what a similarity of 0.8 allows.
MAX_OWN = 1 / 9
MIN_WORDS = 20
MAX_REPEATED = 0.3


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a window of 8 words that the text holds twice or more."""

    def window_hashes(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, F.lit(1), F.size(hashes) - WINDOW + 1),
            lambda _, i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]),
        )

    def covered(places: Column) -> Column:
        """Words under windows that start at the given sorted places."""
        gaps = F.transform(places, lambda p, i: F.least(F.get(places, i + 1) - p, F.lit(WINDOW)))
        return F.reduce(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(WINDOW)))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))

        def twice(ordered: Column) -> Column:
            same = F.filter(
                ordered,
                lambda w, i: F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False))
                | F.coalesce(F.get(ordered, i - 1)["hash"] == w["hash"], F.lit(False)),
            )
            return bind(F.sort_array(F.transform(same, lambda w: w["place"])), covered)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bind(placed, twice))

    return F.when(F.size(word_list) < WINDOW + 1, 0).otherwise(
        bind(F.transform(word_list, lambda w: F.xxhash64(w)), lambda h: bind(window_hashes(h), count))
    )


def text_measures(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(
        F.struct(words(text).alias("words"), lines.alias("lines")),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(t["words"], "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(t["words"]).cast("long").alias("n_repeat_words"),
        ),
    )


def hashed_lines(text: Column) -> Column:
    """A struct for every line: its number of ``words`` and its ``hash``.

    The 64-bit hash ignores case, digits and the amount of white space; it is null for blank lines.
    """

    def plain(line: Column) -> Column:
        digits = F.regexp_replace(F.lower(line), "[0-9]+", "0")
        return F.trim(F.regexp_replace(digits, WORD_GAP, " "))

    return F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            F.size(words(line)).alias("words"),
            bind(plain(line), lambda low: F.when(low != "", F.xxhash64(low))).alias("hash"),
        ),
    )


def common_lines(rows: DataFrame, min_documents: int = MIN_DOCUMENTS, min_share: float = MIN_SHARE) -> DataFrame:
    """The lines that too many different documents of one host hold: rows ``row_key``, ``common``.

    ``rows`` has ``row_key``, ``host``, ``text_key`` and ``lines``, the hashed
    lines of a document. Copies of a text count once. So do near copies:
    documents that consist almost wholly of lines held by many count once for
    all that have the same rarest of these lines.
    """
    work_root(rows.sparkSession)
    own = F.filter(F.array_distinct("lines"), lambda line: line["hash"].isNotNull())
    lines = rows.select("row_key", "host", "text_key", own.alias("own"))
    counted = (
        lines.select("host", F.explode("own.hash").alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= min_documents)
    )
    hosts = rows.groupBy(F.col("host").alias("_host")).agg(F.count_distinct("text_key").alias("texts"))
    often = counted.join(hosts, F.expr("host <=> _host")).where(F.col("documents") >= min_share * F.col("texts"))
    often = often.select("_host", F.col("line").alias("_line"), "documents", "texts")
    all_words = F.reduce("own", F.lit(0), lambda total, line: total + line["words"])
    held = (
        lines.select("row_key", "host", "text_key", all_words.alias("all_words"), F.explode("own").alias("line"))
        .join(often, F.expr("host <=> _host and line.hash = _line"))
        .groupBy("row_key")
        .agg(
            *[F.first(name).alias(name) for name in ("host", "text_key", "all_words", "texts")],
            F.collect_set(F.struct("documents", "_line", "line.words")).alias("often"),
        )
        .checkpoint()
    )
    other_words = F.reduce("often", F.col("all_words"), lambda rest, line: rest - line["words"])
    same = F.when(other_words > MAX_OWN * F.col("all_words"), F.col("text_key")).otherwise(
        F.array_min("often")["_line"]
    )
    common = (
        held.select("host", "texts", same.alias("same"), F.explode("often._line").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("different"), F.first("texts").alias("texts"))
        .where((F.col("different") >= min_documents) & (F.col("different") >= min_share * F.col("texts")))
        .select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    )
    return (
        held.select("row_key", "host", F.explode("often._line").alias("line"))
        .join(common, F.expr("host <=> _host and line = _line"))
        .groupBy("row_key")
        .agg(F.collect_set("line").alias("common"))
    )


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Measure every document, take out common lines, and decide whether it is kept.

    One row per input row: the input's columns inside the struct ``doc``,
    ``measures``, ``base_failed``, ``cleaned`` (the text without common lines)
    and ``kept``. A null text has no words and is rejected; rows without a host
    count as one host; copies of a text count as one document, and repeated
    rows all get the same verdict.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(host).alias("host"),
        F.col(text).alias("text"),
        hashed_lines(body).alias("lines"),
        F.xxhash64(F.struct("*")).alias("row_key"),
        F.xxhash64(body).alias("text_key"),
    )
    shared = common_lines(rows)
    failed = (F.col("measures.n_words") < MIN_WORDS) | (
        F.col("measures.n_repeat_words") > MAX_REPEATED * F.col("measures.n_words")
    )

    def stays(line: Column) -> Column:
        return line["hash"].isNull() | ~F.array_contains("common", line["hash"])

    kept_lines = F.transform(
        F.filter(F.arrays_zip(F.split("text", "\n").alias("line"), "lines"), lambda l: stays(l["lines"])),
        lambda l: l["line"],
    )
    remaining = F.reduce(F.filter("lines", stays), F.lit(0), lambda total, line: total + line["words"])
    # One comparison: Spark would measure each text a second time to filter by ``failed`` before the join.
    needed = F.when(failed, float("inf")).otherwise(MIN_KEPT * F.col("measures.n_words"))
    return (
        rows.withColumn("measures", text_measures(F.coalesce("text", F.lit(""))))
        .join(shared, "row_key", "left")
        .withColumn("common", F.coalesce("common", F.array().cast("array<bigint>")))
        .select(
            "doc",
            "measures",
            failed.alias("base_failed"),
            F.when(F.size("common") == 0, F.col("text"))
            .otherwise(F.array_join(kept_lines, "\n"))
            .alias("cleaned"),
            (remaining >= needed).alias("kept"),
        )
    )
