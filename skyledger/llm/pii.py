"""Detect and redact PII using only built-in Spark functions, without a shuffle.

Each kind of PII has a recognizer. Its regex finds candidate spans, its validator checks them
(usually with a checksum), and the surrounding context words raise or lower each span's score.

Spark's regex functions do not return the offsets of all matches, so these are computed by splitting
the text on the same pattern and summing the lengths of the parts. The patterns avoid recursion and
excessive backtracking, so runtime is linear in text length even for long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from skyledger.llm.documents import prevent_pushdown

PII_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: int>>"

# Scores range from 0 to 100. The context window is `CONTEXT_WORDS` words on each side of a span.
MIN_SCORE = 50
CONTEXT_BOOST = 35
CONTEXT_PENALTY = 25
CONTEXT_WORDS = 5
_MAX_CONTEXT_WORD_LENGTH = 32

_SUMS_PER_BLOCK = 128

# Country codes by IBAN length, per ISO 13616.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    The leftmost non-overlapping matches of the Java regex `pattern` that pass the `confirms`
    validator receive the base `score`. A context word in `supporting` raises the score and one in
    `opposing` lowers it. Both are space-separated lists of lowercase words.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: int
    supporting: str = ""
    opposing: str = ""


def passes_luhn(match: Column) -> Column:
    """Validate the Luhn checksum (mod 10, doubling every second digit from the right)."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return when((index % 2 == 0) | (digit == 9), digit).otherwise(2 * digit % 9)

    return (
        _array_sum(transform(reverse(_extract_digits(match)), weight_digit)) % 10 == 0
    )


def passes_mod_97(match: Column) -> Column:
    """Validate the IBAN checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the number must
    equal 1 modulo 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def passes_routing_checksum(match: Column) -> Column:
    """Validate the US routing number checksum (mod 10, with digit weights 3, 7, 1)."""
    weighted = zip_with(
        _extract_digits(match), lit([3, 7, 1] * 3), lambda digit, weight: digit * weight
    )
    return _array_sum(weighted) % 10 == 0


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_phone_digits(match: Column) -> Column:
    return regexp_count(match, lit("[0-9]")).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


def _mixes_letters_and_digits(match: Column) -> Column:
    return regexp_count(match, lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")) >= 4


_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# These base scores are high enough that context cannot lower them below `MIN_SCORE`. The
# lookbehinds only stop the regex engine from retrying inside a run that already failed to match.
CONTEXT_FREE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        score=90,
        supporting="contact email mail mailto reply write",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        score=75,
        supporting="address client gateway host ip server",
        opposing="build chapter release section version",
    ),
    Recognizer(
        "card",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        passes_luhn,
        score=75,
        supporting="amex card carte credit debit kreditkarte mastercard tarjeta visa",
        opposing="ean invoice isbn order serial tracking",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_phone_digits,
        score=75,
        supporting="call cell fax mobile phone tel telefon telephone téléphone teléfono",
        opposing="balance offset sum total",
    ),
)

# Except for IBANs, which have a strong checksum, these need a supporting word to reach `MIN_SCORE`.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{_IBAN_PATTERN})(?!\w)",
        passes_mod_97,
        score=70,
        supporting="account bank compte cuenta iban konto transfer",
        opposing="example sample specimen",
    ),
    Recognizer(
        "routing_number",
        r"[0-3](?<![\w.-].)[0-9]{8}(?![.-]?\w)",
        passes_routing_checksum,
        score=30,
        supporting="aba ach bank routing wire",
        opposing="invoice order tracking",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        _is_valid_ssn,
        score=35,
        supporting="security social ssn tax taxpayer",
        opposing="invoice order part serial",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(2-9])(?<![\w(+.-])(?<![0-9)] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![.-]?\w)",
        isnotnull,
        score=35,
        supporting="call cell fax mobile phone tel telephone",
        opposing="invoice order part serial",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        _mixes_letters_and_digits,
        score=25,
        supporting="apikey bearer credential key passwd password secret token",
        opposing="checksum commit digest public sha",
    ),
)

RECOGNIZERS = CONTEXT_FREE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS


def find_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add a `pii` column with the validated spans in `text` that score at least `min_score`.

    Spans are ordered by recognizer, then by `start`. Offsets are zero-based code point positions,
    and `end` is exclusive. Spans of the same kind never overlap; overlapping spans of different
    kinds are all kept. A match that fails validation is dropped without retrying a shorter match.
    The context window stops at the adjacent match of the same kind.

    All input rows are returned, including duplicates. Null or empty text yields no spans, and long
    text is scanned in full.
    """
    text = coalesce("text", lit(""))
    spans = concat(*[_find_spans(text, recognizer) for recognizer in recognizers])
    return documents.withColumn(
        "pii", prevent_pushdown(F.filter(spans, lambda span: span.score >= min_score))
    )


def redact_pii(pii_df: DataFrame) -> DataFrame:
    """Replace the `pii` spans in `text` with a placeholder for their kind, such as `<EMAIL>`.

    Overlapping spans are merged and labelled with the kind of the earliest span, with ties broken
    alphabetically by kind. Text without spans, including null text, is left unchanged.
    """
    sorted_spans = sort_array(
        transform("pii", lambda span: struct(span.start, span.kind))
    )

    def redact_text(characters: Column, spans: Column, ends: Column) -> Column:
        # Starts and ends are sorted independently, so a start at or after the previous end marks
        # a gap between merged spans.
        def render_segment(span: Column, prev_end: Column) -> Column:
            start = coalesce(span.start, size(characters))
            gap = array_join(F.slice(characters, prev_end + 1, start - prev_end), "")
            placeholder = concat(lit("<"), upper(span.kind), lit(">"))
            return when(start >= prev_end, concat_ws("", gap, placeholder))

        return array_join(zip_with(spans, array_prepend(ends, 0), render_segment), "")

    redacted = _evaluate_once(
        split("text", ""),
        lambda chars: redact_text(chars, sorted_spans, sort_array("pii.end")),
    )
    return pii_df.withColumn(
        "text", when(size("pii") > 0, redacted).otherwise(col("text"))
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for each match of `recognizer`, with a null score if it fails validation."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            match = get(matches, i)
            score = _score_context(recognizer, get(gaps, i), get(gaps, i + 1))
            validated_score = when(recognizer.confirms(match), score)
            return struct(
                lit(recognizer.kind), end - F.length(match), end, validated_score
            )

        end_deltas = transform(
            matches, lambda match, i: F.length(get(gaps, i)) + F.length(match)
        )
        return transform(_prefix_sums(end_deltas), build_span).cast(PII_SPANS_TYPE)

    def to_spans(matches: Column) -> Column:
        spans = _evaluate_once(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(F.array().cast(PII_SPANS_TYPE))

    return _evaluate_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), to_spans
    )


def _score_context(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    def extract_words(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)

    def adjust_score(context: Column) -> Column:
        def has_any(keywords: str) -> Column:
            return arrays_overlap(context, split(lit(keywords), " ")).cast("int")

        delta = CONTEXT_BOOST * has_any(
            recognizer.supporting
        ) - CONTEXT_PENALTY * has_any(recognizer.opposing)
        return greatest(least(recognizer.score + delta, lit(100)), lit(0))

    max_chars = lit(CONTEXT_WORDS * _MAX_CONTEXT_WORD_LENGTH)
    windows = [
        reverse(extract_words(right(text_before, max_chars))),
        extract_words(left(text_after, max_chars)),
    ]
    return _evaluate_once(
        concat(*[F.slice(words, 1, CONTEXT_WORDS) for words in windows]), adjust_score
    )


def _prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty array.

    The sums are computed in blocks because `array_append` copies the whole array.
    """

    def last(array: Column) -> Column:
        return element_at(array, -1)

    def compute_sums(array: Column) -> Column:
        def append_block(blocks: Column, block_start: Column) -> Column:
            sums = aggregate(
                F.slice(array, block_start, _SUMS_PER_BLOCK),
                F.array(last(last(blocks))),
                lambda acc, x: array_append(acc, last(acc) + x),
            )
            return array_append(blocks, F.slice(sums, 2, _SUMS_PER_BLOCK))

        block_starts = sequence(lit(1), size(array), lit(_SUMS_PER_BLOCK))
        blocks = aggregate(
            block_starts, lit([[0]]).cast("array<array<int>>"), append_block
        )
        return F.slice(flatten(blocks), 2, size(array))

    return _evaluate_once(values, compute_sums)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every element when it is referenced inside a lambda.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def _extract_digits(match: Column) -> Column:
    return regexp_extract_all(match, lit("[0-9]"), 0).cast("array<int>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)
