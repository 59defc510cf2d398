"""Find and replace text spans.

A span is a struct with ``kind``, ``start`` and ``end``. Offsets are zero-based and measured in code
points, and ``end`` is exclusive.
"""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from centflow.llm.expressions import bind, prefix_scan, extract_words


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost, non-overlapping matches of ``pattern`` and filters them by ``accepts``.

    ``needs`` is a substring that every match contains, so texts without it are skipped.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    needs: str = ""

    def spans(self, text: Column) -> Column:
        """Return the accepted matches in order, as spans with a ``value`` field."""
        matches = find_match_spans(text, self.pattern, self.kind)
        if self.accepts:
            matches = F.filter(matches, lambda span: self.accepts(span["value"]))
        return F.when(text.contains(self.needs), matches).otherwise(F.array())


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Concatenate the spans from each detector in order. Spans of different kinds may overlap."""
    return F.concat(*(detector.spans(text) for detector in detectors))


def find_match_spans(text: Column, pattern: str, kind: str = "") -> Column:
    """Return all matches as spans with a ``value``. The pattern must not match an empty string."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches, prefix_scan(offset_deltas, operator.add), build_span
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(extract_words(text, pattern), locate_matches)


def select_span_positions(spans: Column) -> Column:
    """Keep only the ``kind``, ``start`` and ``end`` fields of each span."""
    fields = ("kind", "start", "end")
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.concat_ws(",", entries)


def placeholder(span: Column) -> Column:
    """Return the span's kind in square brackets."""
    return F.concat(F.lit("["), span["kind"], F.lit("]"))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column] = placeholder
) -> Column:
    """Replace each span in the text. When spans overlap, the overlap is trimmed from the later one."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 uses four bytes per code point, so offsets resolve without scanning the text.
        # Prepend a byte order mark: the decoder strips one, which must not be the text's own.
        byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), byte_slice), "UTF-32")

    def build_segment(utf32: Column, span: Column, prev_end: Column) -> Column:
        start = F.greatest(span["start"], prev_end)
        segment = F.concat(
            slice_text(utf32, prev_end, start),
            replacement(span.withField("start", start)),
        )
        suffix = slice_text(utf32, prev_end, F.length(text))
        return F.when(span.isNull(), suffix).when(span["end"] > prev_end, segment)

    def apply_replacements(sorted_spans: Column) -> Column:
        prev_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        segments = bind(
            F.encode(text, "UTF-32"),
            lambda utf32: F.zip_with(
                sorted_spans,
                prev_ends,
                lambda span, prev_end: build_segment(utf32, span, prev_end),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, F.concat_ws("", segments)).otherwise(
            text
        )

    return bind(sort_spans(spans), apply_replacements)
