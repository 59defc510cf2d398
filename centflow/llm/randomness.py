"""Statistical tests of whether a token is uniformly random over its encoding's alphabet."""

import math
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from centflow.llm.expressions import bind, total


@dataclass(frozen=True)
class Encoding:
    """An encoding alphabet, defined by its character classes in symbol value order."""

    name: str
    classes: tuple[str, ...]

    def fits(self, token: Column) -> Column:
        """Return whether the token uses only characters from this alphabet.

        Two-class alphabets require both classes, since a plain word or number implies no encoding.
        """
        patterns = [rf"\A[{re.escape(''.join(self.classes))}]++\z"]
        if len(self.classes) == 2:
            patterns += [f"[{characters}]" for characters in self.classes]
        return reduce(operator.and_, map(token.rlike, patterns))


# Ordered by increasing alphabet size. A token is assigned the first encoding that matches.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex", (digits, "ABCDEF")),
    Encoding("base32", (ascii_uppercase, "234567")),
    Encoding("base32", (ascii_lowercase, "234567")),
    Encoding("base36", (digits, ascii_uppercase)),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits, "+/")),
)

# Abramowitz and Stegun's formula 7.1.26 for the complementary error function.
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def run_randomness_tests(token: Column) -> Column:
    """Return the inferred ``encoding`` and the test p-values for a token of base64 characters.

    ``symbols`` and ``classes`` are chi-squared uniformity tests over individual symbols and over
    character classes such as digits and uppercase letters, whose counts are less sparse for short
    tokens. ``runs`` is a runs test on the two halves of the alphabet, and ``serial`` tests lag-1
    serial correlation. The tests are not independent, so ``combined`` applies the Bonferroni
    correction. URL-safe base64 is treated as base64.
    """

    def run_tests(normalised: Column, encoding: Column) -> Column:
        values = F.transform(
            F.split(normalised, ""),
            lambda symbol: F.instr(encoding["alphabet"], symbol),
        )
        return bind(
            values,
            lambda symbol_values: _compute_p_values(
                normalised, symbol_values, encoding
            ),
        )

    def add_combined_p_value(results: Column) -> Column:
        p_values = [results[name] for name in ("symbols", "classes", "runs", "serial")]
        return results.withField(
            "combined", F.least(len(p_values) * F.least(*p_values), F.lit(1.0))
        )

    results = bind(
        F.translate(token, "-_", "+/"),
        lambda normalised: bind(
            _infer_encoding(normalised),
            lambda encoding: run_tests(normalised, encoding),
        ),
    )
    return bind(results, add_combined_p_value)


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""

    def compute_tail(z_score: Column) -> Column:
        t = 1 / (1 + _ERFC_SCALE * F.abs(z_score) / math.sqrt(2))
        coefficients = F.lit(list(reversed(_ERFC_COEFFICIENTS)))
        polynomial = F.aggregate(
            coefficients, F.lit(0.0), lambda acc, coeff: (acc + coeff) * t
        )
        tail_prob = polynomial * F.exp(-z_score * z_score / 2) / 2
        return F.when(z_score >= 0, tail_prob).otherwise(1 - tail_prob)

    return bind(z, compute_tail)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _infer_encoding(token: Column) -> Column:
    def to_struct(encoding: Encoding) -> Column:
        return F.struct(
            F.lit(encoding.name).alias("name"),
            F.lit(list(encoding.classes)).alias("classes"),
            F.lit("".join(encoding.classes)).alias("alphabet"),
        )

    return F.coalesce(
        *(F.when(encoding.fits(token), to_struct(encoding)) for encoding in ENCODINGS)
    )


def _compute_p_values(token: Column, symbol_values: Column, encoding: Column) -> Column:
    """Compute the p-values of the four tests from a token and its 1-based symbol values."""
    base = F.length(encoding["alphabet"])
    num_pairs = F.size(symbol_values) - 1
    neighbours = F.slice(symbol_values, 1, num_pairs), F.slice(
        symbol_values, 2, num_pairs
    )

    def sum_over_pairs(term_fn: Callable[[Column], Column]) -> Column:
        return bind(
            (base + 1) / 2,
            lambda mean: total(
                F.zip_with(*neighbours, lambda a, b: term_fn((a - mean) * (b - mean))),
                "double",
            ),
        )

    # A random symbol starts a new run with probability 0.5, independently of all earlier symbols.
    num_transitions = sum_over_pairs(lambda product: (product < 0).cast("int"))
    runs_z = (2 * num_transitions - num_pairs) / F.sqrt(num_pairs)
    serial_z = (
        sum_over_pairs(lambda product: product)
        / ((base * base - 1) / 12)
        / F.sqrt(num_pairs)
    )
    return F.struct(
        encoding["name"].alias("encoding"),
        _uniformity_p_value(token, F.split(encoding["alphabet"], ""), base).alias(
            "symbols"
        ),
        _uniformity_p_value(token, encoding["classes"], base).alias("classes"),
        (2 * normal_tail(F.abs(runs_z))).alias("runs"),
        (2 * normal_tail(F.abs(serial_z))).alias("serial"),
    )


def _uniformity_p_value(token: Column, bins: Column, base: Column) -> Column:
    """Return Pearson's chi-squared p-value over ``bins``, strings partitioning the ``base`` symbols."""
    length = F.octet_length(token)

    def count_occurrences(symbol: Column) -> Column:
        return length - F.octet_length(F.replace(token, symbol))

    def weighted_square(bin_symbols: Column) -> Column:
        return F.pow(
            total(F.transform(F.split(bin_symbols, ""), count_occurrences)), 2
        ) / F.length(bin_symbols)

    statistic = (
        total(F.transform(bins, weighted_square), "double") * base / length - length
    )
    return chi_squared_tail(statistic, F.size(bins) - 1)
