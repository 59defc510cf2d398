"""Tests for PII detection and masking, using a Python regex reference. All PII is synthetic."""

import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from centflow.llm import queries
from centflow.llm.personal_data import DETECTORS, sanitise
from centflow.llm.spans import detect_spans, format_spans, replace_spans
from tests.building import collect_sorted
from tests.llm import plain


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    # Mask very long runs: Python's regex search is quadratic on them, and none in the sample match.
    searchable = re.sub(r"x{1000,}|1{1000,}", lambda run: "#" * len(run[0]), text)
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, searchable)
        if is_valid(match[0])
    ]


def test_optimized_patterns_match_reference_on_random_text(frame):
    rng = random.Random(1)
    fragments = [
        *"@@...--  +_(é",
        "a",
        "b.c",
        "0",
        "1.2",
        "255",
        "256",
        "4222222222222",
        "\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    spans_df = frame("n int, text string", list(enumerate(texts))).select(
        "n", format_spans(detect_spans(F.col("text"), DETECTORS))
    )
    assert collect_sorted(spans_df) == [
        (n, plain.listed(find_reference_spans(t))) for n, t in enumerate(texts)
    ]


def test_overlapping_spans_are_all_masked(frame):
    df = frame(
        "text string", [("\ufeff\U0001f600 u@1.2.3.4\ufeff, +1 555 010 9999x@y.z end",)]
    )
    masked_df = df.select(
        replace_spans(F.col("text"), detect_spans(F.col("text"), DETECTORS))
    )
    assert collect_sorted(masked_df) == [
        ("\ufeff\U0001f600 [email]\ufeff, [phone][email] end",)
    ]
