"""License notice detection using diagonal voting.

Each word k-gram shared by a text and a template votes for a diagonal: its position in the text
minus its position in the template. An exact match puts all votes on one diagonal, and each word
insertion or deletion shifts later votes to an adjacent one. Bands of nearby diagonals with enough
votes become candidate spans, which are verified by word-level edit distance.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centflow.llm.documents import with_doc_key, join_results
from centflow.llm.expressions import ascii_lower, bind, map_ngrams, extract_words
from centflow.llm.license_templates import PHRASES, TEMPLATES, Template
from centflow.operators.joins import lookup_join
from centflow.operators.probes import prefilter_by_keys
from centflow.sources.literals import create_literal_df
from centflow.sources.scratch import scratch_scope, stage, stage_result

# Java regex matches individual characters with a lookup table, which is much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for fuzzy template matching.

    Diagonals up to ``max_drift`` apart are merged. A span's edit distance may be at most
    ``max_edit_percent`` of the template's word count. Templates shorter than ``gram_words`` words
    never match.
    """

    gram_words: int = 3
    max_drift: int = 8
    max_edit_percent: int = 20


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    voting: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Detect license mentions and notices in each document.

    Returns ``doc_id``, ``n_words``, ``mentions``, ``notices``, ``labels`` and ``document`` per row.

    Words are sequences of ASCII alphanumeric or non-ASCII characters, indexed from 0. ``mentions``
    holds the ``start`` and ``label`` of each occurrence of the lowercase ``phrases``. ``notices``
    holds the ``start``, ``end``, ``label`` and ``similarity`` of each verified span. Overlaps are
    resolved by highest similarity, then longest template, then template order. ``labels`` holds
    the sorted, distinct labels from both.

    Null or empty text yields zero words and empty arrays. Duplicate rows get the same result.
    """
    rows = with_doc_key(docs)

    def summarize_words(words: Column) -> Column:
        n_words = F.size(words).cast("long").alias("n_words")
        return F.struct(n_words, _find_mentions(words, phrases).alias("mentions"))

    word_summary = F.inline(
        F.transform(F.array(_words(F.col("text"))), summarize_words)
    )
    joined = join_results(rows, _find_notices(rows, templates, voting), word_summary)
    notices = F.coalesce("notices", F.array())
    labels = F.sort_array(F.array_union(F.col("mentions.label"), notices["label"]))
    return joined.withColumns({"notices": notices, "labels": labels}).select(
        "doc_id", "n_words", "mentions", "notices", "labels", "document"
    )


def _words(text: Column) -> Column:
    return extract_words(ascii_lower(text), _WORD_PATTERN)


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        def match_ngram(ngram: list[Column], start: Column) -> Column:
            mention = F.struct(start.alias("start"), F.lit(label).alias("label"))
            return F.when(F.array(*ngram) == F.lit(phrase), mention)

        matches = F.array_compact(map_ngrams(words, len(phrase), match_ngram))
        return F.when(F.array_contains(words, phrase[-1]), matches).otherwise(F.array())

    empty_mentions = F.array().cast("array<struct<start:int,label:string>>")
    phrase_mentions = [
        find_phrase(phrase.split(), label) for phrase, label in phrases.items()
    ]
    return F.sort_array(F.concat(empty_mentions, *phrase_mentions))


@scratch_scope()
def _find_notices(
    rows: DataFrame, templates: Sequence[Template], voting: MatchConfig
) -> DataFrame:
    """Return ``doc_key`` and ``notices`` for documents with at least one notice."""

    def explode_ngrams(words: Column) -> Column:
        hashes = map_ngrams(
            words, voting.gram_words, lambda ngram, _: F.xxhash64(*ngram)
        )
        return F.posexplode(hashes)

    template_df = _build_template_table(rows.sparkSession, templates, voting)
    # A text has at most one word per two characters, which bounds the size of both broadcasts.
    max_words = sum(len(template.text) // 2 + 1 for template in templates)
    hits = lookup_join(
        rows.select(
            "doc_key", explode_ngrams(_words(F.col("text"))).alias("at", "gram")
        ),
        template_df.select(
            "template",
            "size",
            "max_edits",
            explode_ngrams(F.col("words")).alias("place", "gram"),
        ),
        max_words,
        ["gram"],
    )
    spans = stage(_find_candidate_spans(hits, voting))
    texts = prefilter_by_keys(
        rows.select("doc_key", "text"), spans.rows, spans.count, ["doc_key"]
    )
    candidates = texts.dropDuplicates(["doc_key"]).join(spans.rows, "doc_key")
    excerpts = candidates.select("doc_key", F.inline(_extract_excerpts()))
    verified = _verify_excerpts(
        lookup_join(excerpts, template_df, max_words, ["template"])
    )
    notice = F.struct("start", "end", "label", "similarity")
    by_doc = _resolve_overlaps(verified).groupBy("doc_key")
    return stage_result(
        by_doc.agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    ).rows


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], voting: MatchConfig
) -> DataFrame:
    template_df = create_literal_df(
        spark,
        [(i, t.label, t.text, t.required) for i, t in enumerate(templates)],
        "template int, label string, text string, required string",
    )
    return (
        template_df.withColumns(
            {"words": _words(F.col("text")), "required": _words(F.col("required"))}
        )
        .withColumn("size", F.size("words"))
        .withColumn("max_edits", F.expr(f"size * {voting.max_edit_percent} DIV 100"))
        .drop("text")
    )


def _find_candidate_spans(hits: DataFrame, voting: MatchConfig) -> DataFrame:
    """Return each document's candidate ``spans``, one per diagonal band with enough votes.

    ``start`` and ``end`` bound the matched words. ``left`` and ``right`` are the bounds of the full
    template when aligned to the text.
    """
    group_cols = ["doc_key", "template", "size", "max_edits"]
    diagonal = F.col("diagonal")
    diagonals = (
        hits.groupBy(*group_cols, (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(
            F.count("*").alias("votes"),
            F.min("place").alias("first"),
            (F.max("place") + voting.gram_words).alias("last"),
        )
        .repartition("doc_key")
    )
    diagonal_window = Window.partitionBy("doc_key", "template").orderBy("diagonal")
    drift = diagonal - F.lag("diagonal").over(diagonal_window)
    is_new_band = drift > F.least(F.lit(voting.max_drift), "max_edits")
    bands = (
        diagonals.withColumn("apart", is_new_band)
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(F.struct("first", -F.col("votes"), "diagonal")).alias("head"),
            F.max(F.struct("last", "votes", "diagonal")).alias("tail"),
        )
    )
    # Each edit invalidates at most ``gram_words`` of a template's k-grams.
    min_votes = F.col("size") + 1 - voting.gram_words * (F.col("max_edits") + 1)
    span = F.expr(
        "struct(template, head.diagonal + head.first AS start, tail.diagonal + tail.last AS end,"
        " head.diagonal AS left, tail.diagonal + size AS right)"
    )
    is_valid_span = F.expr(
        "span.end > span.start AND abs(tail.diagonal - head.diagonal) <= max_edits"
    )
    candidates = bands.withColumn("span", span).filter(
        (F.col("votes") >= min_votes) & is_valid_span
    )
    return candidates.groupBy("doc_key").agg(F.collect_list("span").alias("spans"))


def _extract_excerpts() -> Column:
    """Add a ``found`` field to each span with the words aligned to its template."""

    def with_words(words: Column, span: Column) -> Column:
        indices = F.sequence(span["left"], span["right"] - 1)
        excerpt = F.array_compact(F.transform(indices, lambda i: F.get(words, i)))
        return span.withField("found", excerpt)

    return bind(
        _words(F.col("text")),
        lambda words: F.transform("spans", lambda s: with_words(words, s)),
    )


def _verify_excerpts(excerpts: DataFrame) -> DataFrame:
    """Keep excerpts within ``max_edits`` that contain the required phrase; add ``similarity``."""

    def encode_words(col_name: str) -> Column:
        # Encode each word as one character so that levenshtein counts word-level edits.
        def to_code_point(word: Column) -> Column:
            return F.lpad(F.hex(F.array_position("words", word) + 0x10000), 8, "0")

        return F.decode(
            F.unhex(F.concat_ws("", F.transform(col_name, to_code_point))), "UTF-32"
        )

    edits = F.levenshtein(encode_words("found"), encode_words("words"))
    has_required = F.contains(encode_words("found"), encode_words("required"))
    matches = excerpts.withColumn("edits", edits).filter(
        has_required & F.expr("edits <= max_edits")
    )
    return matches.withColumn("similarity", 1 - F.col("edits") / F.col("size"))


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    position_window = Window.partitionBy("doc_key").orderBy("start", "end", "template")
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("doc_key", "stretch").orderBy(
        F.desc("similarity"), F.desc("size"), "template", "start"
    )
    return (
        spans.withColumn("apart", F.col("start") >= prev_max_end)
        .withColumn("stretch", F.count_if("apart").over(position_window))
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
    )
