"""Column helpers for work on whole texts, all made of built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space separates words everywhere in this package.
WORD_GAP = r"[\x20\x09-\x0D]+"
# Characters kept on either side of a match, as its context.
CONTEXT = 40
NO_SPANS = "array<struct<start:bigint,end:bigint,match:string,before:string,after:string>>"


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(values: Column, step: int = 256) -> Column:
    """0 followed by the running totals of an array of numbers.

    Works in chunks of ``step`` values, so that an array of any length takes
    time close to proportional to it.
    """

    def extend(start: Column, chunk: Column) -> Column:
        return F.reduce(
            chunk,
            F.array(start),
            lambda totals, x: F.concat(totals, F.array(F.element_at(totals, -1) + x.cast("long"))),
        )

    chunks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(values) / step) - 1, F.lit(0)).cast("int")),
        lambda i: F.slice(values, i * step + 1, F.lit(step)),
    )
    return F.reduce(
        chunks,
        F.array(F.lit(0).cast("long")),
        lambda totals, chunk: F.concat(
            F.slice(totals, F.lit(1), F.size(totals) - 1), extend(F.element_at(totals, -1), chunk)
        ),
    )


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches of a pattern in a text, with their places.

    An array of structs in text order: ``start`` and ``end`` (code points, end
    exclusive), ``match``, and up to 40 characters ``before`` and ``after`` it,
    reaching no further than the neighbouring matches. Empty for a text
    without a match; null for a null text. The pattern must not match the
    empty text.
    """

    def places(pieces: Column) -> Column:
        hits, gaps = pieces["hits"], pieces["gaps"]
        widths = F.zip_with(
            hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda hit, gap: F.length(hit) + F.length(gap)
        )
        return bind(
            running_totals(widths),
            lambda ends: F.transform(
                hits,
                lambda hit, i: F.struct(
                    (ends[i + 1] - F.length(hit)).alias("start"),
                    ends[i + 1].alias("end"),
                    hit.alias("match"),
                    F.right(gaps[i], F.lit(CONTEXT)).alias("before"),
                    F.left(gaps[i + 1], F.lit(CONTEXT)).alias("after"),
                ),
            ),
        )

    pieces = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
        F.split(text, pattern, -1).alias("gaps"),
    )
    return F.when(text.rlike(pattern), bind(pieces, places)).when(
        text.isNotNull(), F.array().cast(NO_SPANS)
    )


def span_text(spans: Column) -> Column:
    """Spans with a ``kind`` written as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WORD_GAP), "")
