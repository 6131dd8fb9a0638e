"""Personal data (PII) detection and masking, using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their score. Offsets are zero-based, end-exclusive and in code points.

The patterns are possessive and never restart inside a run that failed to match. They therefore run
in linear time and constant stack space, however long a run of letters or digits is.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfspark.functions.text import ColumnOrName, as_column
from shelfspark.llm.columns import (
    bind,
    span_gaps,
    merge_spans,
    running_totals,
    array_sum,
)
from shelfspark.llm.rows import doc_id

FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Only texts that match ``hint`` are searched. A validated match starts at ``score``, which is
    raised by a nearby ``supporting`` word and lowered by a ``misleading`` one. The match is
    reported if it reaches the minimum score, or regardless of score if ``always`` is set.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: Sequence[str]
    misleading: Sequence[str] = (
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "version",
    )
    always: bool = False
    hint: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    return array_sum(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an uppercase IBAN without spaces has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.position(character, lit(string.digits + string.ascii_uppercase)) - 1
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ipv4_address(match: Column) -> Column:
    def is_octet(part: Column) -> Column:
        return coalesce(part.try_cast("int") <= 255, lit(False))

    return forall(split(match, r"\."), is_octet)


def _is_card_number(match: Column) -> Column:
    return bind(
        _extract_digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_iban(match: Column) -> Column:
    normalized = replace(match, lit(" "))
    return bind(
        normalized, lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban)
    )


_PHONE_WORDS = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax")

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda match: lit(True),
        score=0.9,
        supporting=("email", "mail", "contact"),
        misleading=(),
        always=True,
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=_is_ipv4_address,
        score=0.6,
        supporting=("ip", "address", "host", "server", "client"),
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        confirm=_is_card_number,
        score=0.6,
        supporting=("card", "credit", "debit", "visa", "mastercard"),
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda match: F.length(_extract_digits(match)).between(9, 15),
        score=0.6,
        supporting=_PHONE_WORDS,
        always=True,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
        r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        confirm=_is_iban,
        score=0.9,
        supporting=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        supporting=("ssn", "social security"),
    ),
    Recognizer(
        "sin",
        r"(?<![0-9][ -]?)[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}(?![ -]?[0-9])",
        confirm=lambda match: passes_luhn(_extract_digits(match)),
        score=0.3,
        supporting=("social insurance", "assurance sociale"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        confirm=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        score=0.4,
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
        confirm=lambda match: match.rlike("[A-Za-z]"),
        score=0.3,
        supporting=("password", "passwd", "secret", "token", "key", "apikey", "bearer"),
    ),
)


def findings(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``score`` of every finding in a text.

    Findings are sorted by start offset, then by recognizer order. Matches of one kind are leftmost
    and non-overlapping, and substrings of a match that fails validation are not retried. Findings
    of different kinds may overlap.
    """
    text = as_column(text)
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))
    kinds = lit([recognizer.kind for recognizer in recognizers])

    def run_recognizers(hint_matches: Column) -> Column:
        results = [
            when(
                hint_matches[hints.index(recognizer.hint)],
                _find_matches(text, recognizer, min_score),
            )
            for recognizer in recognizers
        ]
        return flatten(array_compact(array(*results)))

    def add_sort_key(finding: Column) -> Column:
        priority = array_position(kinds, finding["kind"])
        return struct(
            finding["start"].alias("start"),
            priority.alias("place"),
            finding.alias("found"),
        )

    unsorted_findings = bind(
        array(*(text.rlike(hint) for hint in hints)), run_recognizers
    )
    return sort_array(transform(unsorted_findings, add_sort_key))["found"].cast(
        FINDINGS_TYPE
    )


def _find_matches(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["between"]

        def build_finding(end: Column, i: Column) -> Column:
            context_chars = lit(CONTEXT_CHARS)
            context = concat_ws(
                "\n", right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
            )
            finding = struct(
                lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(context, recognizer).alias("score"),
            )
            return when(recognizer.confirm(matches[i]), finding)

        offset_deltas = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(running_totals(offset_deltas), build_finding)

    # Spark returns matches without offsets, so derive them from the text between matches.
    parts = struct(
        regexp_extract_all(text, lit(recognizer.pattern), 0).alias("matches"),
        split(text, recognizer.pattern).alias("between"),
    )
    threshold = 0.0 if recognizer.always else min_score
    return F.filter(
        bind(parts, locate_matches), lambda finding: finding["score"] >= threshold
    )


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(keywords: Sequence[str]) -> Column:
        keyword_pattern = "|".join(rf"\Q{word}\E" for word in keywords) or "(?!)"
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{keyword_pattern})(?!\p{{L}})"
        ).cast("int")

    evidence = contains_any(recognizer.supporting) - contains_any(recognizer.misleading)
    score = F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 6)
    return greatest(least(score, lit(1.0)), lit(0.0))


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``. Null and empty texts have no findings.

    Rows are processed independently without a shuffle, so duplicate rows and null ids pass through.
    Other columns are ignored, and empty input yields empty output.
    """
    # A generator is evaluated once, whereas a plain column could be inlined into each later use.
    findings_col = explode(array(findings("text", recognizers, min_score)))
    return docs.select(doc_id(), findings_col.alias("findings"))


def mask_personal_data(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each merged span of findings in ``text`` with ``mask``. A null text stays null."""

    def mask_spans(spans: Column) -> Column:
        def join_gaps_with_mask(characters: Column) -> Column:
            def extract_gap_text(gap: Column) -> Column:
                length = gap["end"] - gap["start"]
                return array_join(F.slice(characters, gap["start"] + 1, length), "")

            return array_join(
                transform(span_gaps(spans, size(characters)), extract_gap_text), mask
            )

        return when(
            size(spans) > 0, bind(split("text", ""), join_gaps_with_mask)
        ).otherwise(col("text"))

    return docs.withColumn(
        "text", bind(merge_spans(findings("text", recognizers, min_score)), mask_spans)
    )
