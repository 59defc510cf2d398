"""Detect secrets using known patterns and statistical randomness tests.

Every long token is run through the tests in ``randomness``, under the null hypothesis that it is a
random key. The Benjamini-Hochberg procedure then decides which tokens are cleared as ordinary text,
bounding the expected fraction of real keys among the cleared tokens. All other tokens are reported.

Test power increases with token length, so the procedure is stratified by encoding and log2 length
bucket. It runs over the distinct tokens of the whole corpus, and the allowed false discovery rate
(FDR) is divided by four each time the length doubles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centflow.llm.documents import with_doc_key
from centflow.llm.expressions import bind, extract_words
from centflow.llm.randomness import run_randomness_tests
from centflow.llm.spans import (
    Detector,
    sort_spans,
    detect_spans,
    find_match_spans,
    select_span_positions,
    replace_spans,
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", needs="AKIA"),
    Detector("hex", "[0-9a-f]{24,}"),
)

# P-values are rounded up to a grid, which keeps them valid and lets a bounded histogram rank them.
# Grade g represents the p-value 10 ** (-g / _GRADES_PER_DECADE).
_GRADES_PER_DECADE = 20
_MIN_P_VALUE = 1e-30


@dataclass(frozen=True)
class SecretPolicy:
    """Scan settings: pattern detectors, minimum token length to test, and the FDR at that length."""

    detectors: Sequence[Detector] = DETECTORS
    min_length: int = 20
    false_discovery_rate: float = 0.02

    @property
    def token_pattern(self) -> str:
        """Regex matching at least ``min_length`` standard or URL-safe base64 characters."""
        return f"[A-Za-z0-9+/_-]{{{self.min_length},}}"


def scan_secrets(
    docs_df: DataFrame, policy: SecretPolicy = SecretPolicy()
) -> DataFrame:
    """Scan each row for secrets, returning ``doc_id``, ``spans``, ``clean_text`` and ``document``.

    ``spans`` contains the full detector matches, plus uncleared tokens with kind ``random``. Spans
    are sorted by start, with detector matches first on ties, and may overlap. They are masked in
    ``clean_text``. No text is shuffled.

    Null or empty text has no spans. Each distinct token counts once, and tokens with the same
    rounded p-value are treated as ties. Duplicate rows each get the same result.
    """
    keyed_df = with_doc_key(docs_df)
    text = F.col("text")
    thresholds = _compute_fdr_thresholds(keyed_df, policy)
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )

    def is_potential_secret(score: Column) -> Column:
        threshold = F.try_element_at(
            threshold_map.cast("map<string,bigint>"), score["stratum"]
        )
        return threshold.isNull() | (score["grade"] < threshold)

    random_spans = F.filter(
        find_match_spans(text, policy.token_pattern, "random"),
        lambda token: bind(_grade_token(token["value"], policy), is_potential_secret),
    )
    spans = sort_spans(
        select_span_positions(
            F.concat(detect_spans(text, policy.detectors), random_spans)
        )
    )
    clean_text = replace_spans(text, F.col("spans")).alias("clean_text")
    return keyed_df.withColumn("spans", spans).select(
        "doc_id", "spans", clean_text, "document"
    )


def _grade_token(token: Column, policy: SecretPolicy) -> Column:
    """Return a token's ``stratum``, log2 length bucket (``doublings``) and p-value ``grade``."""
    length_bucket = F.length(F.bin(F.floor(F.length(token) / policy.min_length))) - 1

    def build_score(test_results: Column) -> Column:
        p_value = F.greatest(test_results["combined"], F.lit(_MIN_P_VALUE))
        return F.struct(
            F.concat_ws("/", test_results["encoding"], length_bucket).alias("stratum"),
            length_bucket.alias("doublings"),
            F.floor(-_GRADES_PER_DECADE * F.log10(p_value)).alias("grade"),
        )

    return bind(run_randomness_tests(token), build_score)


def _compute_fdr_thresholds(df: DataFrame, policy: SecretPolicy) -> dict[str, int]:
    """Return the minimum grade that clears a token, for each stratum that has one (at most 160)."""
    tokens_df = df.select(
        F.explode(extract_words(F.col("text"), policy.token_pattern)).alias("token")
    )
    scores_df = tokens_df.select(
        F.xxhash64("token").alias("token_hash"),
        F.inline(F.array(_grade_token(F.col("token"), policy))),
    )
    histogram_df = scores_df.distinct().groupBy("stratum", "doublings", "grade").count()
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(F.desc("grade")))
    fdr = policy.false_discovery_rate / F.pow(4, "doublings")
    p_value = F.pow(10, -F.col("grade") / _GRADES_PER_DECADE)
    tested_df = histogram_df.withColumn(
        "passes", p_value <= fdr * rank / F.sum("count").over(stratum_window)
    )
    return dict(
        tested_df.filter("passes").groupBy("stratum").agg(F.min("grade")).collect()
    )
