"""Masking personal data, and the terms that would give it away (after Sánchez and Batet, 2016).

Patterns find the protected entities: addresses and numbers. Masking one is of little use if a word next
to it occurs almost only where that entity does. An entity e carries -log P(e) of information, and a term
t reveals log P(e | t) - log P(e) of it, with both probabilities counted over all documents. The share
that it reveals is its disclosure: 0 for a term that says nothing, 1 for one that never occurs without e.

Every entity is scored, however rare. But by the counts alone, an entity of one text is given away by each
word that happens to occur only in that text. So a disclosure is weighted by how surely the two belong
together: fully if they stand side by side or meet in several texts, and else the less the further apart they are.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.expressions import (
    let,
    find_match_spans,
    find_matches,
    running,
    total,
)
from tenderlens.llm.rows import select_documents
from tenderlens.operators.relational import evaluate_once
from tenderlens.operators.skew import HOT_GROUP_ROWS, join_skewed_totals
from tenderlens.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
GENERALISED, REMOVED = "generalised", "removed"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def compute_luhn_term(character: Column, index_from_right: Column) -> Column:
        digit = character.cast("int") * (1 + index_from_right % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    passes_luhn = (
        total(F.transform(F.reverse(find_matches(value, "[0-9]")), compute_luhn_term))
        % 10
        == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), passes_luhn
    ).otherwise(False)


@dataclass(frozen=True)
class EntityType:
    """A type of protected entity. ``sign`` is a prefilter regex: only matching texts are searched for ``pattern``."""

    name: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


# The lookbehinds and possessive quantifiers do not affect results. They keep matching linear and avoid stack overflow.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityType("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    EntityType("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    EntityType(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity types to protect and the disclosure thresholds for generalising or removing a term.

    If a term and an entity co-occur in only one distinct text, the score has full weight when they are adjacent
    and half weight at ``half_weight_gap`` code points apart. Each additional text in which they co-occur reduces
    the distance penalty, which disappears at ``full_weight_texts`` distinct texts.
    ``broader_terms`` maps lower-case terms to their replacements. Other terms become [NAME], [NUMBER] or [TERM].
    """

    kinds: tuple[EntityType, ...] = ENTITY_TYPES
    generalise_from: float = 0.8
    remove_from: float = 0.95
    half_weight_gap: int = 80
    full_weight_texts: int = 3
    broader_terms: Mapping[str, str] = field(default_factory=dict)


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's sanitised ``text`` and the ``spans`` ``(kind, start, end)`` redacted from the original.

    Offsets are zero-based code points with an exclusive end. Spans are ordered by the policy's entity types, then
    ``GENERALISED`` and ``REMOVED``, then by start. Entities of different types may overlap; all are reported,
    and each is replaced by its type in brackets unless another covers it. Terms are redacted only in documents
    containing an entity they disclose, so documents without entities, including null and empty ones, have no spans.
    """
    corpus = select_documents(docs, id_column, text_column).select("doc_id", "text")
    scanned = evaluate_once(
        corpus, entities=_find_entities(F.col("text"), policy.kinds)
    )
    pii_docs = materialize(
        scanned.filter("size(entities) > 0").withColumn(
            "text_key", F.unhex(F.sha2("text", 256))
        )
    )
    annotated = join_skewed_totals(
        pii_docs,
        _find_disclosing_spans(corpus, pii_docs, policy),
        ["text_key"],
        "copies",
    )
    spans = F.concat("entities", F.coalesce("terms", F.array()))
    redacted_docs = annotated.select(
        "doc_id", F.inline(F.array(_redact_text(F.col("text"), spans, policy)))
    )
    clean_docs = scanned.filter("size(entities) = 0").select(
        "doc_id", "text", F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return clean_docs.unionByName(redacted_docs)


def _find_entities(text: Column, entity_types: tuple[EntityType, ...]) -> Column:
    def find_spans(rank: int, entity_type: EntityType) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match.value),
        )
        spans = F.transform(
            valid_matches, lambda match: _build_span(F.lit(rank), match)
        )
        return F.when(text.rlike(entity_type.sign), spans).otherwise(F.array())

    return F.concat(
        *(
            find_spans(rank, entity_type)
            for rank, entity_type in enumerate(entity_types)
        )
    )


def _build_span(rank: Column, match: Column) -> Column:
    return F.struct(
        rank.alias("rank"),
        *(match[name].alias(name) for name in ("start", "end", "value"))
    )


def _find_disclosing_spans(
    corpus: DataFrame, pii_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``copies`` and the ``terms`` that disclose an entity, for each distinct text that has such terms."""
    texts = materialize(_assign_subjects(pii_docs))
    tokenized = evaluate_once(
        texts, terms=find_match_spans(F.col("text"), TERM_PATTERN)
    )
    cooccurrences = tokenized.select(
        "text_key", "copies", "terms", F.inline("subjects")
    )
    gaps = _min_mention_distances(F.col("terms"), F.col("starts"), F.col("reaches"))
    cooccurrences = cooccurrences.select(
        "text_key", "copies", "subject", "with_entity", F.inline(gaps)
    )
    doc_frequencies = (
        corpus.select(F.explode(_distinct_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )

    information_content = F.log(corpus.count() / F.col("with_entity"))
    disclosure = 1 + F.try_divide(
        F.log(F.col("with_both") / F.col("count")), information_content
    )
    weight = _association_weight(F.col("gap"), F.col("texts"), policy)
    is_disclosing = F.col("disclosure") >= min(
        policy.generalise_from, policy.remove_from
    )
    # Keep hot keys even if they score below the threshold, so the skew join can detect and distribute them.
    pair_scores = (
        cooccurrences.groupBy("subject", "with_entity", "term")
        .agg(
            F.sum("copies").alias("with_both"),
            F.count("*").alias("texts"),
            F.min("gap").alias("gap"),
        )
        .join(doc_frequencies, "term")
        .select("subject", "term", "texts", (weight * disclosure).alias("disclosure"))
        .filter(is_disclosing | (F.col("texts") > HOT_GROUP_ROWS))
    )
    term_scores = (
        join_skewed_totals(
            cooccurrences, materialize(pair_scores), ["subject", "term"], "texts"
        )
        .filter(is_disclosing)
        .groupBy("text_key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    occurrences = texts.select(
        "text_key",
        "copies",
        F.explode(find_match_spans(F.col("text"), TERM_PATTERN)).alias("match"),
    )
    rank = len(policy.kinds) + (F.col("disclosure") >= policy.remove_from).cast("int")
    return materialize(
        occurrences.withColumn("term", F.lower("match.value"))
        .join(term_scores, ["text_key", "term"])
        .groupBy("text_key", "copies")
        .agg(F.collect_list(_build_span(rank, F.col("match"))).alias("terms"))
    )


def _association_weight(
    min_gap: Column, num_texts: Column, policy: RedactionPolicy
) -> Column:
    """Return a weight in [0, 1] for a pair that co-occurs in ``num_texts`` texts with minimum distance ``min_gap``."""
    proximity = 1 / (1 + (min_gap / policy.half_weight_gap) ** 2)
    recurrence = (num_texts - 1) / (policy.full_weight_texts - 1)
    return F.when(
        num_texts < policy.full_weight_texts, proximity + (1 - proximity) * recurrence
    ).otherwise(1.0)


def _min_mention_distances(terms: Column, starts: Column, max_ends: Column) -> Column:
    """Return each distinct ``term`` in a text with its minimum ``gap`` to a mention, using binary search."""
    powers = F.sequence(F.log2(F.size(starts) + 1).cast("int"), F.lit(0))
    steps = F.transform(powers, lambda power: F.pow(F.lit(2), power).cast("int"))

    def with_gap(match: Column, steps: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(starts, index + step - 1) < match.end, index + step
            ).otherwise(index)

        def compute_gap(index: Column) -> Column:
            min_gap = F.least(
                match.start - F.get(max_ends, index - 1),
                F.get(starts, index) - match.end,
            )
            return F.greatest(min_gap, F.lit(0))

        return F.struct(
            F.lower(match.value).alias("term"),
            F.aggregate(steps, F.lit(0), advance, compute_gap).alias("gap"),
        )

    def deduplicate_terms(sorted_gaps: Column) -> Column:
        return F.filter(
            sorted_gaps,
            lambda entry, i: ~entry.term.eqNullSafe(F.get(sorted_gaps, i - 1).term),
        )

    gaps = let(
        steps,
        lambda bound_steps: F.transform(
            terms, lambda match: with_gap(match, bound_steps)
        ),
    )
    return let(F.sort_array(gaps), deduplicate_terms)


def _assign_subjects(pii_docs: DataFrame) -> DataFrame:
    """Deduplicate the texts that contain entities and add each text's ``subjects``.

    Entities that occur in exactly the same texts have identical counts and are grouped into one subject, so a
    list of thousands of addresses is paired with its terms once rather than once per address. Each subject holds
    the sorted ``starts`` of its mentions in the text and, in ``reaches``, the running maximum of their end offsets.
    """
    texts = pii_docs.groupBy("text_key").agg(
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
        F.first("entities").alias("entities"),
    )
    mentions = materialize(
        texts.select("text_key", "copies", F.inline("entities"))
        .groupBy(
            "text_key",
            "copies",
            F.concat_ws(":", "rank", _normalize_entity(F.col("value"))).alias("entity"),
        )
        .agg(F.collect_list(F.struct("start", "end")).alias("places"))
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.count("*").alias("texts"),
        F.sum("copies").alias("with_entity"),
        F.bit_xor(F.xxhash64("text_key")).alias("subject"),
    )
    subjects = (
        join_skewed_totals(mentions, entity_stats, ["entity"], "texts")
        .groupBy("text_key", "subject", "with_entity")
        .agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("places"))
        .withColumns(
            {
                "starts": F.col("places.start"),
                "reaches": running(F.col("places.end"), F.greatest),
            }
        )
        .groupBy("text_key")
        .agg(
            F.collect_list(
                F.struct("subject", "with_entity", "starts", "reaches")
            ).alias("subjects")
        )
    )
    return texts.drop("entities").join(subjects, "text_key")


def _normalize_entity(value: Column) -> Column:
    """Normalize an entity for comparison by lower-casing text or stripping number formatting."""
    return F.when(value.rlike("[A-Za-z@]"), F.lower(value)).otherwise(
        F.regexp_replace(value, "[ ()-]", "")
    )


def _distinct_terms(text_column: str) -> Column:
    return F.array_distinct(
        F.transform(
            find_matches(F.col(text_column), TERM_PATTERN), lambda term: F.lower(term)
        )
    )


def _redact_text(text: Column, spans: Column, policy: RedactionPolicy) -> Column:
    """Return a struct of the sanitised text and the spans to report."""
    labels = F.lit(
        [entity_type.name for entity_type in policy.kinds] + [GENERALISED, REMOVED]
    )

    def get_replacement(span: Column) -> Column:
        broader_terms = F.create_map(
            *(F.lit(word) for pair in policy.broader_terms.items() for word in pair)
        )
        placeholder = F.when(span.value.rlike(r"^\p{N}"), "[NUMBER]").when(
            span.value.rlike(r"^\p{Lu}"), "[NAME]"
        )
        return (
            F.when(labels[span.rank] == REMOVED, "")
            .when(
                labels[span.rank] != GENERALISED,
                F.concat(F.lit("["), F.upper(labels[span.rank]), F.lit("]")),
            )
            .otherwise(
                F.coalesce(
                    broader_terms.cast("map<string, string>")[F.lower(span.value)],
                    placeholder,
                    F.lit("[TERM]"),
                )
            )
        )

    def with_prev_max_end(sorted_spans: Column) -> Column:
        """Add a ``reach`` field to each span, holding the maximum end offset of the preceding spans."""
        max_ends = F.slice(
            F.array_prepend(running(sorted_spans.end, F.greatest), 0),
            1,
            F.size(sorted_spans),
        )
        return F.zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField("reach", max_end),
        )

    def apply_redactions(sorted_spans: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Slicing UTF-32 is O(slice length). Prepend a BOM so decoding preserves any BOM that starts the slice.
            encoded = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), encoded), "UTF-32")

        uncovered = F.filter(sorted_spans, lambda span: span.end > span.reach)
        chunks = F.transform(
            uncovered,
            lambda span: F.concat(
                slice_text(span.reach, span.start), get_replacement(span)
            ),
        )
        reportable = F.filter(
            sorted_spans,
            lambda span: (span.rank < len(policy.kinds)) | (span.end > span.reach),
        )
        output_spans = F.transform(
            F.sort_array(reportable),
            lambda span: F.struct(labels[span.rank], span.start, span.end),
        )
        suffix = slice_text(F.array_max(sorted_spans.end), F.length(text))
        return F.struct(
            F.concat_ws("", chunks, suffix).alias("text"),
            output_spans.cast(_SPANS_SCHEMA).alias("spans"),
        )

    spans_by_start = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(span.start, -span.end, span.alias("span"))
        )
    ).span
    return F.zip_with(
        F.array(let(spans_by_start, with_prev_max_end)),
        F.array(F.encode(text, "UTF-32")),
        apply_redactions,
    )[0]
