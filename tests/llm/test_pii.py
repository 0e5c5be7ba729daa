"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic or published test values."""

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, split

from skyledger.llm import jobs, pii
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_row_values,
    make_documents,
    with_edge_case_rows,
)

CARD_NUMBER = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
KEY = "0a1b2c3d4e5f60718293a4b5"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def luhn(match):
    doubled = (
        digit << i % 2 for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def mod_97(match):
    compact = match.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    )


def detect_spans(spark, texts, **options):
    """Return the detected spans of each text as (kind, matched text, score) tuples."""
    rows = (
        pii.find_pii(make_documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.pii]
        for row in rows
    ]


def test_high_confidence_kinds_match_reference_rules_on_random_text(spark, rng):
    fragments = [
        *"  ..--@@+()0129a_\n🙂é",
        "4111",
        "1111",
        CARD_NUMBER,
        "255",
        "256",
        "10.0.0.1",
        "b.example",
    ]
    fragments += ["+1 555", "0000000000001", "x@y.z", "79927398713"]
    rows = with_edge_case_rows(
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(3000)
    )
    result = pii.find_pii(make_documents(spark, rows))
    assert_extra_columns_preserved(result)
    actual = Counter(
        (
            row.doc_id,
            tuple(span[:3] for span in row.pii if span.kind in REFERENCE_RULES),
        )
        for row in result.select("doc_id", "pii").collect()
    )
    assert actual == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )
    assert (
        min(Counter(kind for _, spans in actual for kind, *_ in spans).values()) > 100
    )


@pytest.mark.parametrize(
    "validator, plain, start, length",
    [
        (pii.passes_luhn, luhn, "4-", 14),
        (pii.passes_mod_97, mod_97, "GB82 WEST ", 14),
        (
            pii.passes_routing_checksum,
            lambda match: sum(map(int.__mul__, extract_digits(match), [3, 7, 1] * 3))
            % 10
            == 0,
            "",
            9,
        ),
    ],
)
def test_checksums_match_reference(spark, rng, validator, plain, start, length):
    texts = [start + "".join(rng.choices("0123456789", k=length)) for _ in range(1000)]
    valid_df = make_documents(spark, enumerate(texts)).where(validator(col("text")))
    assert (
        sorted(row.text for row in valid_df.collect())
        == sorted(filter(plain, texts))
        != []
    )


def test_context_words_raise_and_lower_scores(spark):
    cases = {
        f"see {CARD_NUMBER}": [("card", CARD_NUMBER, 75)],
        f"My VISA: {CARD_NUMBER}": [("card", CARD_NUMBER, 100)],
        f"{CARD_NUMBER} is the order": [("card", CARD_NUMBER, 50)],
        f"card one two three four five {CARD_NUMBER}": [("card", CARD_NUMBER, 75)],
        f"discard {CARD_NUMBER}": [("card", CARD_NUMBER, 75)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 50)],
        f"to {IBAN} BIC": [("iban", IBAN, 70)],
        f"for example {IBAN}": [],
        f"IBAN {IBAN[:-1]}3": [],
        "routing 011000015.": [("routing_number", "011000015", 65)],
        "routing 011000016 or just 011000015x": [],
        "SSN 078-05-1120": [("ssn", "078-05-1120", 70)],
        "room 078-05-1120": [],
        "SSN 666-05-1120": [],
        "call (212) 555-0100": [("local_phone", "(212) 555-0100", 70)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 100)],
        f'api_key = "{KEY}"': [("secret", KEY, 60)],
        f"public key {KEY}": [],
        "password internationalizations": [],
    }
    assert dict(zip(cases, detect_spans(spark, cases), strict=True)) == cases


def test_recognizers_and_min_score_are_configurable(spark):
    recognizer = pii.Recognizer(
        "badge", "B-[0-9]+", pii.passes_luhn, 40, supporting="badge"
    )
    texts = ["badge B-18", "B-18", "badge B-19"]
    assert detect_spans(spark, texts, recognizers=[recognizer]) == [
        [("badge", "B-18", 75)],
        [],
        [],
    ]
    assert detect_spans(spark, texts, recognizers=[recognizer], min_score=0)[1] == [
        ("badge", "B-18", 40)
    ]


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark):
    long_runs = ["x" * 500_000, "7" * 500_000, "7 " * 250_000, "+1" + "(" * 500_000]
    texts = [*long_runs, "a@b" + ".c" * 200_000, "é a@b.c" * 50_000]
    result = pii.find_pii(make_documents(spark, enumerate(texts))).orderBy("doc_id")
    spans = [
        [tuple(span.values())[:3] for span in row]
        for row in result.toArrow()["pii"].to_pylist()
    ]
    email_spans = [("email", offset + 2, offset + 7) for offset in range(0, 350_000, 7)]
    assert spans == [[], [], [], [], [("email", 0, 400_003)], email_spans]


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"🙂 a@b.example, {CARD_NUMBER}.": "🙂 <EMAIL>, <CARD>.",
        "root@10.0.0.1 and 10.0.0.2": "<EMAIL> and <IP>",
        "+1 555 010 0100@b.example!": "<PHONE>!",
        "10.0.0.1+1 555 010 0100": "<IP><PHONE>",
    }
    result = pii.redact_pii(pii.find_pii(make_documents(spark, enumerate(cases))))
    assert_extra_columns_preserved(result)
    assert [row.text for row in result.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_handles_empty_input_and_existing_pii_column(spark):
    assert pii.redact_pii(pii.find_pii(make_documents(spark, []))).isEmpty()
    conflicting_df = make_documents(spark, [(1, "a@b.example")]).withColumn(
        "pii", lit("mine")
    )
    assert [span.kind for span in pii.find_pii(conflicting_df).first().pii] == ["email"]


def test_job_matches_reference_rules_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    expected = Counter()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans = find_reference_spans(row["text"])
        kind_counts, span_strings = Counter(kind for kind, *_ in spans), [
            "%s:%d:%d" % span for span in spans
        ]
        digest = hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        expected[
            row["doc_id"],
            *[kind_counts[kind] for kind in REFERENCE_RULES],
            digest,
            tuple(span_strings),
        ] += 1
    result = jobs.find_personal_data(spark, sample_dir)
    leading_spans = F.slice(
        split("spans", ","), 1, expr("int(n_email + n_ip + n_card + n_phone)")
    )
    assert (
        count_row_values(result.withColumn("spans", leading_spans), *result.columns)
        == expected
    )
    result.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
