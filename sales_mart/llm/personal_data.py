"""Find and mask personal data in texts.

Patterns propose spans, checksums confirm them where the kind has one, and
words close by raise or lower the score. Everything is a column expression.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_mart.llm.texts import bind, match_spans


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def _short_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(match, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255
    )


def _luhn(match: Column) -> Column:
    return bind(_digits(match), lambda d: F.length(d).between(16, 19) & F.call_function("luhn_check", d))


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _mod97(match: Column) -> Column:
    """Whether an IBAN's rearranged digits, letters counting from 10, leave 1 when divided by 97."""
    code = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4))), "")
    rest = F.reduce(
        F.array_remove(turned, ""),
        F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise(
            (rest * 100 + F.ascii(c) - 55) % 97
        ),
    )
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its check, and the words that make it more likely.

    ``score`` is the certainty of a confirmed match without such a word close by.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column] | None
    context: str
    score: float


# A run of characters is entered at its start or where the last match ended, and is never given
# back, so that very long runs take time in proportion to their length. The matches are those of
# the plain patterns in the comments.
BASE_KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        "mail|contact|write",
        0.9,
    ),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), parts at most 255
    Kind(
        "ip",
        r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        _short_parts,
        "ip|address|host|server",
        0.7,
    ),
    # [0-9]([\x20-]?[0-9])+, 16 to 19 digits that pass Luhn's check
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, "card|visa|payment|credit", 0.8),
    # \+[0-9][\x20().0-9-]+[0-9], 8 to 15 digits
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_length, "phone|call|tel|mobile|fax", 0.7),
)
MORE_KINDS = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b", _mod97, "iban|account|bank", 0.9),
    # A social security number is only told from other numbers by the words around it.
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", None, "ssn|social|security", 0.3),
)
ALL_KINDS = BASE_KINDS + MORE_KINDS
# What a word of the kind's context within 40 characters adds.
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


def _found(kind: Kind, text: Column) -> Column:
    near = rf"(?i)\b(?:{kind.context})"
    check = kind.check or (lambda match: F.lit(True))
    return F.transform(
        F.filter(match_spans(text, kind.pattern), lambda m: check(m["match"])),
        lambda m: F.struct(
            F.lit(kind.name).alias("kind"),
            m["start"],
            m["end"],
            F.least(
                F.lit(1.0),
                F.lit(kind.score)
                + F.when(m["before"].rlike(near) | m["after"].rlike(near), CONTEXT_BONUS).otherwise(0.0),
            ).alias("score"),
        ),
    )


def find_personal_data(
    docs: DataFrame, kinds=ALL_KINDS, min_score: float = MIN_SCORE, text: str = "text"
) -> DataFrame:
    """Add ``findings`` to every row: an array of (kind, start, end, score), by kind as listed, then start.

    ``start`` and ``end`` count code points, end exclusive. Findings under
    ``min_score`` are left out. All columns of ``docs`` are kept inside the
    struct ``doc``, so that no name clashes. A null text counts as empty and
    has no findings; repeated rows each keep their own row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*[_found(kind, body) for kind in kinds])
    return docs.select(
        F.struct("*").alias("doc"), F.filter(spans, lambda s: s["score"] >= min_score).alias("findings")
    )


def mask(text: Column, findings: Column) -> Column:
    """The text with each finding replaced by its kind in brackets, such as ``[EMAIL]``.

    Findings that overlap are masked as one, under the name of the first.
    """

    def cut(state: Column, s: Column) -> Column:
        return F.when(
            s["start"] >= state["end"],
            F.struct(
                s["end"].alias("end"),
                F.concat(
                    state["parts"],
                    F.array(
                        F.substr(text, (state["end"] + 1).cast("int"), (s["start"] - state["end"]).cast("int")),
                        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")),
                    ),
                ).alias("parts"),
            ),
        ).otherwise(F.struct(F.greatest(state["end"], s["end"]).alias("end"), state["parts"].alias("parts")))

    ordered = F.array_sort(
        F.transform(findings, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    )
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("parts"))
    masked = F.reduce(
        ordered,
        start,
        cut,
        lambda state: F.concat(
            F.array_join(state["parts"], ""), F.substr(text, (state["end"] + 1).cast("int"))
        ),
    )
    return F.when(F.size(findings) > 0, masked).otherwise(text)
