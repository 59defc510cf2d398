"""Tests for secret patterns, randomness tests and false discovery rate control. All keys are fake."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from centflow.llm import queries
from centflow.llm.randomness import run_randomness_tests, chi_squared_tail
from centflow.llm.secret_scan import scan_secrets

HEX_ALPHABET = digits + "abcdef"
ALPHABETS = (
    HEX_ALPHABET,
    ascii_uppercase + "234567",
    ascii_letters + digits,
    ascii_letters + digits + "-_",
)
NON_SECRET_TOKENS = [
    "internationalisations",
    "Donaudampfschifffahrtsgesellschaft",
    "A_VERY_LONG_CONSTANT_NAME",
    "usr/share/applications/defaults",
    "how-to-bake-bread-in-10-minutes",
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "0z0z0z0z0z0z0z0z0z0z0z",
    "12345678901234567890123",
]
REFERENCE_RULES = {
    "assign": (
        "(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def generate_random_keys(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(ALPHABETS[n % 4], k=rng.randint(20, 90)))
        for n in range(count)
    ]


def compute_p_values(frame, tokens: list[str]) -> dict:
    df = frame("token string", [(token,) for token in tokens])
    return dict(df.select("token", run_randomness_tests(F.col("token"))).collect())


def test_randomness_p_values_match_reference_formulas(frame):
    token = "0123456789abcdef0011aaff"
    centred = [HEX_ALPHABET.index(symbol) - 7.5 for symbol in token]
    products = [a * b for a, b in pairwise(centred)]
    runs_z = (2 * sum(product < 0 for product in products) - 23) / math.sqrt(23)
    serial_z = sum(products) / 21.25 / math.sqrt(23)
    symbol_chi2 = sum(
        (Counter(token)[symbol] - 1.5) ** 2 / 1.5 for symbol in HEX_ALPHABET
    )
    class_chi2 = (14 - 15) ** 2 / 15 + (10 - 9) ** 2 / 9
    cases = [(symbol_chi2, 15), (class_chi2, 1), (24.996, 15), (92.010, 63)]
    df = frame("statistic double, freedom int", cases)
    tail_probs = [
        row[0] for row in df.select(chi_squared_tail(*map(F.col, df.columns))).collect()
    ]
    assert tail_probs[2:] == pytest.approx([0.05, 0.01], rel=0.01)
    expected = [
        *tail_probs[:2],
        *(math.erfc(abs(z) / math.sqrt(2)) for z in (runs_z, serial_z)),
    ]
    encoding, *actual = compute_p_values(frame, [token])[token]
    assert encoding == "hex"
    assert actual == pytest.approx([*expected, 4 * min(expected)], abs=1e-6)
