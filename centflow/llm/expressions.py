"""Column expressions for text and word arrays, all subquadratic in the text length."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
# Java's regex whitespace class matches exactly the characters above.
WHITESPACE_PATTERN = r"\s+"
WORD_PATTERN = r"\S+"

_POWERS_OF_TWO = f"array({', '.join(str(1 << power) for power in range(31))})"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise, an expression referenced in a higher-order function is re-evaluated per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default words delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return F.split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based line numbers."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.concat_ws("\n", F.transform(indices, lambda i: lines[i]))

    return F.when(
        F.size(line_numbers) > 0, bind(split_lines(text), join_remaining_lines)
    ).otherwise(text)


def map_ngrams(
    words: Column, width: int, combine: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``combine(ngram, start)`` to each n-gram of ``width`` consecutive words."""

    def transform_ngrams(bound: Column) -> Column:
        first_words = F.slice(
            bound, 1, F.greatest(F.size(bound) - (width - 1), F.lit(0))
        )
        return F.transform(
            first_words,
            lambda first, i: combine(
                [first, *(bound[i + n] for n in range(1, width))], i
            ),
        )

    return bind(words, transform_ngrams)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an associative operation (Hillis-Steele algorithm)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(bound: Column) -> Column:
        strides = F.filter(
            F.expr(_POWERS_OF_TWO), lambda stride: stride < F.size(bound)
        )
        return F.aggregate(strides, bound, scan_step)

    return bind(values, scan)


def total(numbers: Column, sql_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(numbers, F.lit(0).cast(sql_type), lambda acc, x: acc + x)
