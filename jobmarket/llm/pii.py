"""Redact PII and the terms that could be used to re-identify it.

A document's protected entities are the identifiers it contains. Masking them is not enough when a
rare name discloses the same information, so each term's disclosure risk is estimated from the whole
corpus: its pointwise mutual information (PMI) with the entity, as a fraction of the entity's
information content. The method is from Sánchez and Batet, "C-sanitized" (2016).

Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.arrays import count_at_most, let, running_max
from jobmarket.llm.identifiers import KINDS, find_identifiers, find_matches
from jobmarket.llm.spans import replace_spans
from jobmarket.operators.joins import broadcast_if_small
from jobmarket.sources.storage import checkpoint

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM_KIND = "term"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term reveals an entity.

    The term must co-occur with the entity, at any distance, in at least ``min_documents`` distinct
    texts, and their PMI must exceed ``max_share`` of the entity's information content. A share of 1
    means the term never occurs without the entity.
    """

    max_share: float = 0.9
    min_documents: int = 1


def sanitize(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return each input ``row`` as a struct, with its redacted ``spans`` and ``sanitized`` text.

    Identifiers are replaced with a placeholder for their kind, such as ``[EMAIL]``. Revealing terms
    are replaced throughout the document with ``[NAME]``, ``[NUMBER]`` or otherwise ``[REMOVED]``.
    Texts without identifiers, including nulls, have no spans and are unchanged. Every row counts as
    a document, including duplicates, and only the text column is inspected.
    """
    rows = documents.select(
        F.struct("*").alias("row"), documents[text_column].alias("text")
    )
    text = F.col("text")
    # Identical texts have identical spans, so the text hash is the join key and no id is needed.
    rows = rows.withColumns(
        {"text_key": F.unhex(F.md5(text)), "identifiers": find_identifiers(text)}
    )
    revealing_terms = _find_revealing_terms(rows, policy)
    spans = let(
        F.col("identifiers"),
        lambda matches: _build_redaction_spans(text, matches, F.col("to_hide")),
    )
    return (
        rows.join(broadcast_if_small(revealing_terms), "text_key", "left")
        .select("row", "text", spans.alias("spans"))
        .select(
            "row",
            "spans",
            replace_spans(text, F.col("spans"), _build_placeholder).alias("sanitized"),
        )
    )


def _find_revealing_terms(rows: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return, per ``text_key``, the sorted terms (``to_hide``) that reveal any of its entities."""
    information_content = F.log(rows.count() / F.col("with_entity"))

    def exceeds_max_share(cooccurrences: Column) -> Column:
        # The share is null for an entity in every document, as its information content is zero.
        conditional_information = F.log(F.col("with_term") / cooccurrences)
        return (
            F.try_divide(
                information_content - conditional_information, information_content
            )
            > policy.max_share
        )

    texts = _get_texts_with_identifiers(rows)
    # The lower document frequency bounds the co-occurrence count, so no revealing pair is pruned.
    candidates = checkpoint(
        _count_terms(texts, rows)
        .join(broadcast_if_small(_count_entities(texts)), "text_key")
        .where(exceeds_max_share(F.least("with_term", "with_entity")))
    )
    revealing_pairs = (
        candidates.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
        .where(
            exceeds_max_share(F.col("together"))
            & (F.col("texts") >= policy.min_documents)
        )
        .select("entity", "term")
    )
    return (
        candidates.join(broadcast_if_small(revealing_pairs), ["entity", "term"], "semi")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set("term")).alias("to_hide"))
    )


def _get_texts_with_identifiers(rows: DataFrame) -> DataFrame:
    """Deduplicate texts with identifiers into ``text_key``, ``copies``, ``entities``, ``terms``."""
    entities = F.array_distinct(F.first("identifiers.entity")).alias("entities")
    terms = _extract_distinct_terms(F.first("text")).alias("terms")
    return checkpoint(
        rows.where(F.size("identifiers") > 0)
        .groupBy("text_key")
        .agg(F.count("*").alias("copies"), entities, terms)
    )


def _extract_distinct_terms(text: Column) -> Column:
    # Normalize separators first, since a letter's lowercase form can depend on what follows it.
    normalized = F.trim(F.regexp_replace(text, f"[^{TERM_CHARACTERS}]+", " "))
    return F.array_distinct(F.split(F.lower(normalized), " "))


def _count_terms(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each ``term`` of each text with its document frequency (``with_term``)."""
    mentions = texts.select("text_key", "copies", F.explode("terms").alias("term"))
    counts = (
        rows.select(F.explode(_extract_distinct_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
        .join(mentions.select("term").distinct(), "term")
    )
    return mentions.join(broadcast_if_small(counts), "term")


def _count_entities(texts: DataFrame) -> DataFrame:
    """Return each ``entity`` of each text with its document frequency (``with_entity``).

    Entities that occur in exactly the same texts are revealed by the same terms, so they are
    merged. Otherwise an address directory would produce a cross product of its addresses and words.
    """
    mentions = texts.select("text_key", "copies", F.explode("entities").alias("entity"))
    counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.bit_xor(F.xxhash64("text_key")).alias("texts_key"),
    )
    return (
        mentions.join(broadcast_if_small(counts), "entity")
        .select("text_key", F.col("texts_key").alias("entity"), "with_entity")
        .distinct()
    )


def _find_non_identifier_terms(text: Column, identifiers: Column) -> Column:
    """Return the lowercased ``term``, ``start`` and ``end`` of words that overlap no identifier."""

    def find_terms_outside(intervals: Column) -> Column:
        def has_no_overlap(word: Column) -> Column:
            n_started = count_at_most(intervals["starts"], word["end"] - 1)
            return (
                F.coalesce(F.get(intervals["reach"], n_started - 1), F.lit(0))
                <= word["start"]
            )

        words = F.filter(find_matches(text, f"[{TERM_CHARACTERS}]+"), has_no_overlap)
        return F.transform(
            words, lambda word: word.withField("term", F.lower(word["match"]))
        )

    starts = identifiers["start"]
    max_ends = running_max(identifiers["end"])
    return let(
        F.struct(starts.alias("starts"), max_ends.alias("reach")), find_terms_outside
    )


def _build_redaction_spans(
    text: Column, identifiers: Column, revealing_terms: Column
) -> Column:
    def should_redact(word: Column) -> Column:
        return (
            F.get(revealing_terms, count_at_most(revealing_terms, word["term"]) - 1)
            == word["term"]
        )

    term_spans = F.transform(
        F.filter(_find_non_identifier_terms(text, identifiers), should_redact),
        lambda word: F.struct(
            word["start"].alias("start"),
            F.lit(len(KINDS)).alias("order"),
            F.lit(TERM_KIND).alias("kind"),
            word["end"].alias("end"),
        ),
    )
    pii_spans = F.transform(
        identifiers, lambda identifier: identifier.dropFields("entity")
    )
    sorted_spans = F.when(revealing_terms.isNull(), pii_spans).otherwise(
        F.sort_array(F.concat(pii_spans, term_spans))
    )
    fields = ("kind", "start", "end")
    return F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def _build_placeholder(kind: Column, content: Column) -> Column:
    return (
        F.when(kind != TERM_KIND, F.concat(F.lit("["), F.upper(kind), F.lit("]")))
        .when(content.rlike(r"\p{N}"), "[NUMBER]")
        .when(content.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[REMOVED]")
    )
