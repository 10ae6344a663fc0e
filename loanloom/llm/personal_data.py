"""Redact personal data and the terms that could be used to re-identify it.

Masking an address is not enough if a name in the same document identifies it. Following Sánchez and Batet,
"C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016), a protected entity e has information
content -log p(e), of which a term t reveals log p(e|t) - log p(e). The revealed fraction is the term's
*disclosure*: 0 for a term that is independent of the entity, 1 for a term that implies it. All probabilities are
relative document frequencies in the corpus. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.execution import Stored, checkpoint, checkpoint_with_stats
from loanloom.llm.documents import join_sparse_results, text_or_empty
from loanloom.llm.spans import (
    Detector,
    detect_spans,
    sort_spans,
    let,
    find_spans,
    replace_spans,
    sort_by,
)
from loanloom.operators.joins import join_stored_lookup, apply_bloom_filter

TERM = r"[\p{L}\p{M}\p{N}]++"
REMOVED = "[REMOVED]"
STEM_LENGTH = 3

# Spark map lookups are linear scans, so each text's replacements are hashed into this many smaller maps.
N_TERM_BUCKETS = 32


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check whether a value has 13 to 19 digits and passes the Luhn check."""

    def luhn_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), luhn_digit
    )
    passes_luhn = F.aggregate(luhn_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.length(_extract_digits(value)).between(13, 19) & passes_luhn


# Lookbehinds and possessive quantifiers do not change the matches. They keep matching linear and avoid stack overflows.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needles=("@",),
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        ("+",),
    ),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

# Detects a card number adjacent to other digits, such as an expiry date, where the combined digits fail validation.
EMBEDDED_CARD = Detector(
    "embedded_card",
    r"[0-9](?<!\w[0-9])(?:[0-9]{12,18}|[0-9]{3}(?:[\x20-][0-9]{4}){3})(?!\w)",
    _is_card_number,
)


def stem(term: Column) -> Column:
    """Apply the default, postcode-style generalisation: a prefix followed by ``*``. Return null for short terms."""
    return F.when(
        F.length(term) > STEM_LENGTH,
        F.concat(F.substring(term, 1, STEM_LENGTH), F.lit("*")),
    )


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which entities to protect and the maximum disclosure allowed per term.

    An entity is a value matched by the base or ``further`` detectors. A term co-occurs with an entity if it appears
    anywhere in the same document. A pair must co-occur in at least ``min_texts`` distinct texts to be scored. The
    default is 1, since a rare name identifies the only text that contains it. ``generalise`` maps a lowercase
    term to a broader term, or to null.
    """

    max_disclosure: float = 0.8
    min_texts: int = 1
    further: Sequence[Detector] = (EMBEDDED_CARD,)
    generalise: Callable[[Column], Column] = stem

    @property
    def detectors(self) -> tuple[Detector, ...]:
        """All detectors, in the order in which their spans are listed."""
        return (*BASE_DETECTORS, *self.further)

    def terms(self, text: Column) -> Column:
        """Extract the distinct lowercase terms of a text and their generalisations."""
        raw_terms = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), 0))
        lowercased = F.transform(raw_terms, lambda term: F.lower(term))
        all_terms = let(
            lowercased,
            lambda terms: F.array_union(
                terms, F.transform(terms, lambda term: self.generalise(term))
            ),
        )
        return F.array_compact(all_terms)


def measure_disclosure(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Compute counts and ``disclosure`` for each ``entity`` hash and ``term`` pair that meets ``policy.min_texts``."""
    texts = _texts_with_entities(docs, policy)
    text_entities = _join_text_entities(
        texts, _count_entities(texts, policy).drop("holders")
    )
    term_counts = _count_terms(
        docs, texts.select(F.explode("terms").alias("term")).distinct(), policy
    )
    return _disclosure(
        _build_entity_term_pairs(texts, text_entities, term_counts),
        docs.count(),
        policy,
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(N_TERM_BUCKETS))


def _texts_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the ``key``, number of ``copies``, ``entities`` and ``terms`` of each distinct text with an entity."""
    entity_hashes = F.transform(
        detect_spans(text_or_empty(), policy.detectors),
        lambda span: F.xxhash64(F.lower(span["value"])),
    )
    # A row filter would make Spark run the detectors twice.
    nonempty_entities = F.filter(
        F.array(F.array_distinct(entity_hashes)), lambda entities: F.size(entities) > 0
    )
    docs_with_entities = docs.select(
        "text", F.explode(nonempty_entities).alias("entities")
    )
    first_exprs = (F.first(name).alias(name) for name in ("entities", "text"))
    # A text is smaller than its term array, so extract terms after the shuffle, once per distinct text.
    deduplicated = docs_with_entities.groupBy(_text_hash().alias("key")).agg(
        F.count("*").alias("copies"), *first_exprs
    )
    return checkpoint(
        deduplicated.select(
            "key", "copies", "entities", policy.terms(text_or_empty()).alias("terms")
        )
    )


def _count_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Count documents (``n_entity``) per ``entity`` that meets ``min_texts``. ``holders`` hashes its set of texts."""
    text_entities = texts.select("key", "copies", F.explode("entities").alias("entity"))
    agg_exprs = F.sum("copies").alias("n_entity"), F.count("*").alias("texts")
    entity_counts = text_entities.groupBy("entity").agg(
        *agg_exprs, F.bit_xor("key").alias("holders")
    )
    return entity_counts.filter(F.col("texts") >= policy.min_texts).drop("texts")


def _join_text_entities(texts: DataFrame, entity_counts: DataFrame) -> Stored:
    """Join each text's ``key`` and ``copies`` to the counts of the entities it contains."""
    text_entities = texts.select("key", "copies", F.explode("entities").alias("entity"))
    return checkpoint_with_stats(
        join_stored_lookup(
            text_entities, checkpoint_with_stats(entity_counts), ["entity"]
        )
    )


def _safe_frequency_threshold(
    n_together: str, n_documents: int, policy: RedactionPolicy
) -> Column:
    """Return the document frequency above which a term is safe, given at most ``n_together`` co-occurrences."""
    return F.col(n_together) * F.pow(
        F.lit(n_documents) / F.col(n_together), 1.0 - policy.max_disclosure
    )


def _find_candidate_terms(
    texts: DataFrame, text_entities: Stored, n_documents: int, policy: RedactionPolicy
) -> DataFrame:
    """Find each ``term`` not provably safe from ``texts`` alone, with co-occurrence upper bound ``most_together``."""
    max_entity_counts = (
        text_entities.table.filter("n_entity > copies")
        .groupBy("key")
        .agg(F.max("n_entity").alias("n_entity"))
    )
    joined = join_sparse_results(
        texts.drop("entities"), checkpoint_with_stats(max_entity_counts), F.col("key")
    )
    occurrences = joined.select("copies", "n_entity", F.explode("terms").alias("term"))
    agg_exprs = F.sum("copies").alias("n_seen"), F.max(
        F.coalesce("n_entity", "copies")
    ).alias("n_entity")
    term_stats = (
        occurrences.groupBy("term")
        .agg(*agg_exprs)
        .withColumn("most_together", F.least("n_seen", "n_entity"))
    )
    return term_stats.filter(
        F.col("n_seen")
        <= _safe_frequency_threshold("most_together", n_documents, policy)
    ).select("term", "most_together")


def _count_terms(
    docs: DataFrame, terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Add ``n_term``, the corpus-wide document frequency, to a table of distinct terms."""
    term_lookup = checkpoint_with_stats(terms)
    occurrences = docs.select(
        F.explode_outer(policy.terms(text_or_empty())).alias("term")
    )
    if term_lookup.is_small:
        term_counts = join_stored_lookup(
            join_stored_lookup(occurrences, term_lookup, ["term"], "semi")
            .groupBy("term")
            .count(),
            term_lookup,
            ["term"],
        )
    else:
        term_counts = (
            _bloom_prefilter(occurrences, term_lookup)
            .groupBy("term")
            .count()
            .join(term_lookup.table, "term")
        )
    return term_counts.withColumnRenamed("count", "n_term")


def _bloom_prefilter(uses: DataFrame, term_lookup: Stored) -> DataFrame:
    """Apply a Bloom filter on ``term`` to drop unmatched rows before the shuffle. A few false positives may remain."""
    return apply_bloom_filter(uses, term_lookup, "term")


def _build_entity_term_pairs(
    texts: DataFrame, text_entities: Stored, term_counts: DataFrame
) -> DataFrame:
    """Pair each entity in a text with each of that text's terms listed in ``term_counts``."""
    occurrences = texts.select("key", F.explode("terms").alias("term"))
    term_lookup = checkpoint_with_stats(term_counts)
    text_terms = join_stored_lookup(
        (
            occurrences
            if term_lookup.is_small
            else _bloom_prefilter(occurrences, term_lookup)
        ),
        term_lookup,
        ["term"],
    )
    return join_stored_lookup(text_terms, text_entities, ["key"])


def _disclosure(
    pairs: DataFrame, n_documents: int, policy: RedactionPolicy
) -> DataFrame:
    agg_exprs = F.sum("copies").alias("n_together"), F.count("*").alias("texts")
    return _score_disclosure(
        pairs.groupBy("entity", "n_entity", "term", "n_term").agg(*agg_exprs),
        n_documents,
        policy,
    )


def _score_disclosure(
    pair_counts: DataFrame, n_documents: int, policy: RedactionPolicy
) -> DataFrame:
    supported_pairs = pair_counts.filter(F.col("texts") >= policy.min_texts).drop(
        "texts"
    )
    information_content = F.log(F.lit(n_documents) / F.col("n_entity"))
    pmi = information_content + F.log(F.col("n_together") / F.col("n_term"))
    return supported_pairs.withColumn(
        "disclosure", F.coalesce(F.try_divide(pmi, information_content), F.lit(0.0))
    )


def _find_disclosing_terms(
    pairs: DataFrame, n_documents: int, policy: RedactionPolicy
) -> DataFrame:
    """Return the ``key`` and ``term`` of each pair whose disclosure exceeds ``policy.max_disclosure``."""
    exceeds_limit = F.col("disclosure") > policy.max_disclosure
    # If the entity or the term occurs in only one distinct text, the pair can be scored without aggregation.
    is_single_text = F.least("n_entity", "n_term") == F.col("copies")
    single_text_pairs = pairs.filter(is_single_text).withColumns(
        {"n_together": F.col("copies"), "texts": F.lit(1)}
    )
    multi_text_pairs = pairs.filter(~is_single_text)
    disclosing_pairs = checkpoint_with_stats(
        _disclosure(multi_text_pairs, n_documents, policy)
        .filter(exceeds_limit)
        .select("entity", "term")
    )
    multi_text_terms = join_stored_lookup(
        multi_text_pairs, disclosing_pairs, ["entity", "term"], "semi"
    ).select("key", "term")
    return (
        _score_disclosure(single_text_pairs, n_documents, policy)
        .filter(exceeds_limit)
        .select("key", "term")
        .union(multi_text_terms)
    )


def _build_replacements(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Build bucketed term replacement maps (``shelves``, null if none) for the ``key`` of each text with an entity."""
    texts = _texts_with_entities(docs, policy)
    n_documents = docs.count()
    # Entities found in the same set of texts (e.g. an address list) share disclosing terms, so keep one per group.
    entity_groups = _count_entities(texts, policy).groupBy("holders", "n_entity")
    text_entities = _join_text_entities(
        texts, entity_groups.agg(F.min("entity").alias("entity")).drop("holders")
    )

    term_counts = _count_terms(
        docs, _find_candidate_terms(texts, text_entities, n_documents, policy), policy
    )
    rare_terms = term_counts.filter(
        F.col("n_term")
        <= _safe_frequency_threshold("most_together", n_documents, policy)
    ).drop("most_together")
    pairs = checkpoint(
        _build_entity_term_pairs(texts, text_entities, rare_terms).filter(
            F.col("n_term")
            <= _safe_frequency_threshold("n_entity", n_documents, policy)
        )
    )
    terms_by_text = (
        _find_disclosing_terms(pairs, n_documents, policy)
        .groupBy("key")
        .agg(F.collect_set("term").alias("terms"))
    )

    def build_entries(unsafe_generalisations: Column) -> Column:
        def build_entry(term: Column) -> Column:
            generalised = policy.generalise(term)
            replacement = F.when(
                ~F.array_contains(unsafe_generalisations, generalised), generalised
            ).otherwise(REMOVED)
            return F.struct(term.alias("term"), replacement.alias("replacement"))

        return F.transform("terms", build_entry)

    def collect_map(key: str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    unsafe_generalisations = F.array_intersect(
        F.transform("terms", lambda term: policy.generalise(term)), "terms"
    )
    entries = terms_by_text.select(
        "key", F.inline(let(unsafe_generalisations, build_entries))
    ).withColumn("shelf", _term_bucket(F.col("term")))
    buckets = entries.groupBy("key", "shelf").agg(
        collect_map("term", "replacement").alias("replacements")
    )
    buckets_by_text = buckets.groupBy("key").agg(
        collect_map("shelf", "replacements").alias("shelves")
    )
    return (
        texts.select("key")
        .join(buckets_by_text, "key", "left")
        .select("key", F.struct("shelves").alias("personal_data"))
    )


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add ``personal_data``, an array of spans with ``kind``, ``start``, ``end`` and ``replacement``.

    Entity spans come first, ordered by detector and start, with their kind as the replacement, such as ``[EMAIL]``.
    They are followed by a ``term`` span for every occurrence of a term that exceeds the policy's disclosure limit for
    any entity in the document. These terms are generalised, or removed if there is no generalisation or it also
    exceeds the limit. Base spans are always included; other spans are dropped when contained in another span.

    Documents without entities, including null and empty ones, get an empty array. Duplicate rows count as separate
    documents but as one text. An entity that occurs in every document has no information content to disclose.
    """
    has_entity = F.col("personal_data").isNotNull()
    replacements = F.col("personal_data")["shelves"]
    kinds = F.lit([*(detector.kind for detector in policy.detectors), "term"])

    def build_span(kind: Column, match: Column, replacement: Column) -> Column:
        bounds = match["start"].alias("start"), match["end"].alias("end")
        return F.struct(kind.alias("kind"), *bounds, replacement.alias("replacement"))

    def build_entity_span(match: Column) -> Column:
        return build_span(
            match["kind"],
            match,
            F.concat(F.lit("["), F.upper(match["kind"]), F.lit("]")),
        )

    def build_term_span(match: Column) -> Column:
        lowercased = F.lower(match["value"])
        return build_span(
            F.lit("term"),
            match,
            F.try_element_at(
                F.try_element_at(replacements, _term_bucket(lowercased)), lowercased
            ),
        )

    entity_spans = F.transform(
        detect_spans(text_or_empty(), policy.detectors), build_entity_span
    )
    term_spans = F.filter(
        F.transform(find_spans(text_or_empty(), TERM), build_term_span),
        lambda span: span["replacement"].isNotNull(),
    )
    all_spans = sort_spans(
        F.concat(
            entity_spans,
            F.when(replacements.isNotNull(), term_spans).otherwise(F.array()),
        )
    )
    reported_spans = F.filter(
        all_spans,
        lambda span: span["kind"].isin(*BASE_KINDS) | (span["end"] > span["reach"]),
    )
    sorted_by_kind = sort_by(
        reported_spans, lambda span: [F.array_position(kinds, span["kind"])]
    )
    spans = F.when(
        has_entity, F.transform(sorted_by_kind, lambda span: span.dropFields("reach"))
    ).otherwise(F.array())
    return join_sparse_results(
        docs, checkpoint_with_stats(_build_replacements(docs, policy)), _text_hash()
    ).withColumn("personal_data", spans)


def redact_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace all detected personal data in ``text``. Texts without any, including nulls, are unchanged."""
    scanned = find_personal_data(
        docs.select("doc_id", "text", F.struct("*").alias("document")), policy
    )
    redacted_text = replace_spans(
        F.col("text"), F.col("personal_data"), lambda span: span["replacement"]
    )
    return scanned.select(
        F.col("document").withField("text", redacted_text).alias("document")
    ).select("document.*")
