"""Mask personal data (PII) and the terms that could be used to re-identify it.

Regular expressions detect the protected entities: addresses and numbers. Corpus statistics then
measure how much a term reveals about an entity. Following Sánchez and Batet's C-sanitisation,
disclosure is their pointwise mutual information normalised by the entity's information content:

    log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

It is 0 for an unrelated term and 1 for a term that never occurs without the entity. Probabilities
are fractions of all passages in the corpus; bounding the passage length limits the pairs generated
per passage. An entity co-occurs with the terms in a context window centred on it. The window can
cross passage boundaries, and the entity is counted in every passage that it overlaps.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.llm.documents import with_doc_key, join_results
from centflow.llm.expressions import ascii_lower, bind, total, extract_words
from centflow.llm.spans import (
    Detector,
    detect_spans,
    find_match_spans,
    placeholder,
    select_span_positions,
    replace_spans,
)
from centflow.operators.joins import lookup_join
from centflow.operators.probes import prefilter_by_keys
from centflow.sources.files import WriteResult
from centflow.sources.scratch import scratch_scope, stage, stage_result

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The most general term form. It is added to every passage, so its count is the corpus size.
_WILDCARD = "*"
# Prefer to end a passage at a nearby line break or before a word, then after any other character
# that cannot be part of an entity. Fall back to the end of the current term.
_PASSAGE_END_PATTERN = (
    r".{0,400}?(?:\n|\s(?=\p{L})|\z)"
    r"|.{0,400}?[^\p{L}\p{M}\p{N}\x20().%+@_-]"
    r"|[\p{L}\p{M}\p{N}]*+"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        checksum = total(F.transform(F.split(F.reverse(digits), ""), luhn_term))
        return F.length(digits).between(13, 19) & (checksum % 10 == 0)

    return bind(_extract_digits(value), is_valid)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, needs="+"),
)


def first_two_characters(term: Column) -> Column:
    """Generalise a term without a thesaurus: ``90210`` -> ``90*``, ``smith`` -> ``sm*``."""
    return F.concat(
        F.substring(term, 1, F.least(F.length(term) - 1, F.lit(2))), F.lit("*")
    )


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entities to protect and the thresholds for masking related terms.

    A term reveals an entity if its disclosure is at least ``max_disclosure`` and it occurs in the
    entity's context in at least ``min_texts`` distinct texts. The context covers the entity's
    passage and ``passage_chars`` characters on either side of the entity. Duplicate texts add no
    support. A revealing term is masked in every document, because it discloses the entity even
    where the entity is not mentioned.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    min_texts: int = 3
    passage_chars: int = 2000
    generalise: Callable[[Column], Column] = first_two_characters


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Mask protected entities and revealing terms in each document.

    Returns ``doc_id``, ``entities``, ``terms``, ``clean_text`` and ``document`` for each input row.
    ``entities`` holds the detected spans, ordered by detector and then by start. ``terms`` holds
    the spans of revealing terms, ordered by start, each with a ``replacement``: the generalised
    term, or an empty string if that is also revealing. Both are replaced in ``clean_text``.

    A null or empty text has no spans. Duplicate rows each count towards the probabilities and get
    the same result. An entity whose context overlaps every passage has no information to disclose.
    """
    rows = with_doc_key(docs)
    entities = select_span_positions(detect_spans(F.col("text"), policy.detectors))
    joined = join_results(
        rows, _find_revealing_spans(rows, policy), entities.alias("entities")
    )
    masks = F.transform(
        "entities", lambda span: span.withField("replacement", placeholder(span))
    )
    clean_text = replace_spans(
        F.coalesce("document.text", F.lit("")),
        F.concat(masks, "terms"),
        lambda span: span["replacement"],
    )
    return joined.withColumn("terms", F.coalesce("terms", F.array())).select(
        "doc_id", "entities", "terms", clean_text.alias("clean_text"), "document"
    )


def _split_passages(policy: DisclosurePolicy) -> Column:
    """Split the text into passages with ``start``, ``end``, entity ``contexts`` and ``rest``.

    Each context has an ``entity`` hash, a ``start`` and an ``end``. ``rest`` is the lowercased
    passage text with entities replaced by spaces.
    """
    radius = policy.passage_chars

    def build_passage(passage: Column, entity_spans: Column) -> Column:
        start, end = passage["start"], passage["end"]

        def build_context(span: Column) -> Column:
            return F.struct(
                F.xxhash64(span["kind"], ascii_lower(span["value"])).alias("entity"),
                F.least(start, start + span["start"] - radius).alias("start"),
                F.greatest(end, start + span["end"] + radius).alias("end"),
            )

        masked_text = replace_spans(
            passage["value"],
            entity_spans,
            lambda span: F.repeat(F.lit(" "), span["end"] - span["start"]),
        )
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            F.transform(entity_spans, build_context).alias("contexts"),
            ascii_lower(masked_text).alias("rest"),
        )

    def parse_passage(passage: Column) -> Column:
        entities = detect_spans(passage["value"], policy.detectors)
        return bind(entities, lambda entity_spans: build_passage(passage, entity_spans))

    return F.transform(
        find_match_spans(
            F.col("text"), rf"(?s).{{1,{radius}}}+(?:{_PASSAGE_END_PATTERN})"
        ),
        parse_passage,
    )


def _find_context_passages(rows: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``doc_key``, ``start``, ``terms`` and ``contexts`` for passages overlapping a context."""

    def attach_contexts(passages: Column, passage: Column, index: Column) -> Column:
        # Only the last passage can be shorter than the context radius, so checking neighbours suffices.
        nearby_contexts = F.array(
            *(F.get(passages, index + offset)["contexts"] for offset in (-1, 0, 1))
        )
        contexts = F.filter(
            F.flatten(F.array_compact(nearby_contexts)),
            lambda context: _overlaps_context(context, passage),
        )
        return passage.withField("contexts", contexts)

    passages = bind(
        _split_passages(policy),
        lambda doc_passages: F.transform(
            doc_passages, lambda passage, i: attach_contexts(doc_passages, passage, i)
        ),
    )
    return (
        rows.filter(F.size(detect_spans(F.col("text"), policy.detectors)) > 0)
        .select("doc_key", F.inline(passages))
        .filter("size(contexts) > 0")
        .select(
            "doc_key",
            "start",
            find_match_spans(F.col("rest"), _TERM_PATTERN).alias("terms"),
            "contexts",
        )
    )


def _overlaps_context(
    context: Column, span: Column, offset: Column | int = 0
) -> Column:
    return (span["start"] + offset < context["end"]) & (
        span["end"] + offset > context["start"]
    )


def _terms_in_context() -> Column:
    """Return the passage's terms that overlap a context of ``entity``."""

    def filter_terms(contexts: Column) -> Column:
        def is_in_context(term: Column) -> Column:
            return F.exists(
                contexts,
                lambda context: _overlaps_context(context, term, F.col("start")),
            )

        return F.filter("terms", is_in_context)["value"]

    return bind(
        F.filter("contexts", lambda context: context["entity"] == F.col("entity")),
        filter_terms,
    )


def _hash_term_forms(terms: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct hashes of the terms and their generalisations."""

    def hash_forms(distinct_terms: Column) -> Column:
        generalised = F.transform(distinct_terms, lambda term: policy.generalise(term))
        forms = F.concat(distinct_terms, generalised, F.array(F.lit(_WILDCARD)))
        return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))

    return bind(F.array_distinct(terms), hash_forms)


def _find_revealing_hashes(
    passages: DataFrame, context_passages: DataFrame, policy: DisclosurePolicy
) -> WriteResult:
    """Stage the hashes of the terms and generalisations that reveal at least one entity."""
    has_min_support = F.col("texts") >= policy.min_texts
    text_count = F.count_distinct("content").alias("texts")
    mentions = context_passages.withColumn(
        "entity", F.explode(F.array_distinct("contexts.entity"))
    )
    mentions = mentions.withColumn("content", F.col("doc_key.content"))
    entity_counts = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"), text_count
    )
    frequent_entities = stage(entity_counts.filter(has_min_support).drop("texts"))
    context_hashes = _hash_term_forms(_terms_in_context(), policy)
    pair_counts = stage(
        lookup_join(
            mentions, frequent_entities.rows, frequent_entities.count, ["entity"]
        )
        .select(
            "entity", "with_entity", "content", F.explode(context_hashes).alias("form")
        )
        .groupBy("entity", "with_entity", "form")
        .agg(F.count("*").alias("with_both"), text_count)
        .filter(has_min_support)
    )
    passage_hashes = _hash_term_forms(
        extract_words(F.col("rest"), _TERM_PATTERN), policy
    )
    corpus_forms = passages.select(F.explode(passage_hashes).alias("form"))
    form_counts = stage(
        prefilter_by_keys(corpus_forms, pair_counts.rows, pair_counts.count, ["form"])
        .groupBy("form")
        .agg(F.count("*").alias("with_form")),
        passages=F.max("with_form"),
    )
    inverse_entity_prob = F.lit(form_counts.metrics["passages"] or 1) / F.col(
        "with_entity"
    )
    mutual_information = F.log(
        inverse_entity_prob * F.col("with_both") / F.col("with_form")
    )
    disclosure = F.round(
        F.try_divide(mutual_information, F.log(inverse_entity_prob)), 9
    )
    pair_stats = lookup_join(
        pair_counts.rows, form_counts.rows, form_counts.count, ["form"]
    )
    return stage(
        pair_stats.filter(disclosure >= policy.max_disclosure).select("form").distinct()
    )


@scratch_scope()
def _find_revealing_spans(rows: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``doc_key`` and the spans of revealing ``terms`` for documents that contain any."""
    passages = rows.select("doc_key", F.inline(_split_passages(policy)))
    context_passages = stage(_find_context_passages(rows, policy))
    revealing_hashes = _find_revealing_hashes(passages, context_passages.rows, policy)
    terms = passages.select(
        "doc_key",
        F.col("start").alias("offset"),
        F.inline(find_match_spans(F.col("rest"), _TERM_PATTERN, "term")),
    ).withColumn("form", F.xxhash64("value"))
    candidates = prefilter_by_keys(
        terms, revealing_hashes.rows, revealing_hashes.count, ["form"]
    )
    matches = lookup_join(
        candidates, revealing_hashes.rows, revealing_hashes.count, ["form"], "left_semi"
    )
    generalised = policy.generalise(F.col("value"))
    matches = stage(
        matches.withColumns(
            {"general": generalised, "form": F.xxhash64(generalised)}
        ).drop("value")
    )
    flagged_hashes = revealing_hashes.rows.withColumn("still_revealing", F.lit(True))
    span = F.expr(
        "struct(kind, offset + start AS start, offset + end AS end,"
        " if(still_revealing, '', general) AS replacement)"
    )
    spans_by_doc = lookup_join(
        matches.rows, flagged_hashes, revealing_hashes.count, ["form"], "left"
    ).groupBy("doc_key")
    return stage_result(
        spans_by_doc.agg(F.sort_array(F.collect_set(span)).alias("terms"))
    ).rows
