"""Quality rules: measures of each text, and the lines that its host repeats across documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.llm.documents import with_doc_key, join_results
from centflow.llm.expressions import (
    WORD_PATTERN,
    ascii_lower,
    bind,
    split_lines,
    total,
    remove_lines,
    map_ngrams,
    extract_words,
)
from centflow.operators.joins import lookup_join
from centflow.sources.scratch import scratch_scope, stage, stage_result

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_INLINE_WHITESPACE_PATTERN = r"[\x20\x09\x0B-\x0D]+"
_REPETITION_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """The limits of ``assess``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_percent: int = 1
    max_removed_percent: int = 50


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Measure each row, remove its boilerplate lines, and say whether it is worth keeping.

    A row is ``base_failed`` if it has under ``min_words`` words, or if over ``max_repeat_percent``
    of them lie in three-word windows that it holds more than once.

    Lines are compared without white space, with A to Z in lower case and with all numbers alike. A
    line is boilerplate on a host if it is in more than ``max_line_documents`` and more than
    ``max_line_percent`` of the host's distinct, non-blank texts. A row is ``depleted`` if such
    lines hold over ``max_removed_percent`` of its word characters, and ``kept`` if it is neither
    that nor ``base_failed``. ``clean_text`` is the text without those lines.

    Copies and repeats of a text count once and get the same verdict, so a page that was fetched
    often is left for deduplication. Null hosts are one host. Blank lines always stay. A null or
    empty text measures 0 throughout and fails; a value exactly at a limit passes.
    """
    rows = with_doc_key(docs, host=F.xxhash64(F.col(host).cast("string")))
    joined = join_results(
        rows, _find_boilerplate(rows, rules), _compute_metrics(F.col("text"))
    )
    removed = F.coalesce("removed", F.array())
    removed_chars = total(removed["chars"])
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = 100 * removed_chars > rules.max_removed_percent * F.col("word_chars")
    text = F.coalesce("document.text", F.lit(""))
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.size(removed).cast("long").alias("n_removed_lines"),
        removed_chars.alias("removed_chars"),
        remove_lines(text, removed["line_no"]).alias("clean_text"),
        "document",
    )


def _compute_metrics(text: Column) -> Column:
    """A generator of the five measures, which keeps later filters from splitting the text again."""
    worded_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def of_words(words: Column) -> Column:
        measures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                worded_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in measures.items())
        )

    return F.inline(F.transform(F.array(extract_words(text)), of_words))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Sorting puts equal windows side by side."""
    windows = map_ngrams(
        words,
        _REPETITION_NGRAM_SIZE,
        lambda window, at: F.struct(
            F.concat_ws(" ", *window).alias("words"), at.alias("start")
        ),
    )

    def covered(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["words"].isin(
                *(F.get(ordered, at + side)["words"] for side in (-1, 1))
            )

        starts = F.filter(ordered, has_twin)["start"]
        places = F.transform(
            starts, lambda start: F.sequence(start, start + _REPETITION_NGRAM_SIZE - 1)
        )
        return F.size(F.array_distinct(F.flatten(places)))

    return bind(F.sort_array(windows), covered)


@scratch_scope()
def _find_boilerplate(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Per document that has boilerplate, the ``line_no`` and ``chars`` of each ``removed`` line."""
    squeezed = split_lines(F.regexp_replace("text", _INLINE_WHITESPACE_PATTERN, ""))
    normalised = F.regexp_replace(ascii_lower(F.col("line")), "[0-9]+", "0")
    lines = stage(
        rows.select("doc_key", "host", F.posexplode(squeezed).alias("line_no", "line"))
        .filter("line <> ''")
        .withColumns({"line_hash": F.xxhash64(normalised), "chars": F.length("line")})
        .drop("line")
    ).rows
    texts = F.count_distinct("doc_key.content")
    hosts = stage(lines.groupBy("host").agg(texts.alias("host_texts")))
    counted = lines.groupBy("host", "line_hash").agg(texts.alias("texts"))
    common = stage(counted.filter(F.col("texts") > rules.max_line_documents))
    frequent = stage(
        lookup_join(common.rows, hosts.rows, hosts.count, ["host"])
        .filter(100 * F.col("texts") > rules.max_line_percent * F.col("host_texts"))
        .select("host", "line_hash")
    )
    removed = lookup_join(
        lines, frequent.rows, frequent.count, ["host", "line_hash"], "left_semi"
    )
    per_document = F.collect_set(F.struct("line_no", "chars")).alias("removed")
    return stage_result(removed.groupBy("doc_key").agg(per_document)).rows
