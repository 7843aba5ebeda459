"""Information-theoretic sanitisation, based on Sánchez and Batet (2013, 2016).

Masking an address is of little use if the surrounding words occur only with that address. Each
detected value is therefore treated as a protected *entity*, and corpus-wide statistics measure how
much each term in the same text reveals about it:

    disclosure = PMI(entity; term) / IC(entity)

This is the fraction of the entity's information content, -log p(entity), that the term reveals: 0
if they are independent, and 1 if the term never occurs without the entity. Any rare word co-occurs
with something, so the estimate is discounted by the probability of a chance co-occurrence:

    confidence = 1 - doubt ^ effective_support

The effective support is the number of distinct texts containing both, down-weighted by their word
overlap so that near duplicates count as little more than one text. `doubt` is the probability that
a single co-occurrence is due to chance, and is lower for name-like terms. In a document that
mentions the entity, terms whose discounted disclosure meets a threshold are masked along with it.
Documents without entities are unchanged.

Everything runs in the JVM. Each entity is scored against every term in its texts, regardless of
distance. Only terms that provably cannot meet the threshold are pruned before pairing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import personal_data
from tripmart.llm.columns import (
    between,
    code_points,
    let,
    prefix_scan,
    unique_column_name,
)
from tripmart.operators.frames import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    cut_lineage,
)

TERM_KIND = "term"

_LETTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_LETTER}+"

# A name-like term has at least two digits, or is capitalised other than to start a sentence.
_NAME = (
    rf"(?<!{_LETTER})(?:(?:[\p{{L}}\p{{M}}]*+\p{{N}}){{2}}{_LETTER}*+"
    rf"|(?<![.!?]\s{{1,4}})\p{{Lu}}{_LETTER}*+|\p{{Lu}}{_LETTER}*+(?= \p{{Lu}}))"
)

# Size of the bottom-k sketch of term checksums used to estimate overlap among an entity's texts.
_OVERLAP_TERMS = 32

# For texts with more entities than this, the entity-term join is salted across several tasks.
_ENTITIES_PER_SLICE = 64


@dataclass(frozen=True)
class Policy:
    """Settings for detecting and masking revealing terms."""

    # Minimum value of disclosure * confidence at which a term is masked.
    threshold: float = 0.9
    # Probability that a single co-occurrence is due to chance, for ordinary words and for names.
    word_doubt: float = 0.2
    name_doubt: float = 0.05
    # If true, replace revealing terms with [NAME], [NUMBER] or [TERM]; otherwise remove them.
    generalise: bool = True


def compute_disclosures(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return `texts`, `disclosure` and `confidence` for each co-occurring `entity` and `term`."""
    mentions = _extract_mentions(docs)
    texts = _tokenise_entity_texts(docs, mentions)
    terms = _with_document_counts(_explode_terms(texts), docs)
    pairs = _candidate_pairs(
        terms, _with_entity_stats(mentions, _entity_stats(mentions), texts), F.lit(True)
    )
    return _score_pairs(pairs, docs.count(), policy)


def with_spans(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add a `spans` column containing the detector spans followed by the revealing term spans.

    Null or empty text has no spans, and long text is not truncated. Document ids are not used, so
    they may be null or duplicated. Duplicate texts all count towards the probabilities, but only
    once towards the support. A term inside a detector span is masked as part of that span and does
    not get its own.
    """
    to_mask = _find_terms_to_mask(docs, policy)
    join_key = unique_column_name(docs, "text_hash")
    terms_col = unique_column_name(docs, "revealing_terms")
    terms_by_text = (
        to_mask.groupBy("text_hash")
        .agg(F.collect_set("term_hash"))
        .toDF(join_key, terms_col)
    )
    if to_mask.count() <= BROADCAST_ROW_LIMIT:
        terms_by_text = F.broadcast(terms_by_text)

    def is_revealing(value: Column) -> Column:
        return F.array_contains(terms_col, F.xxhash64(F.lower(value)))

    def append_term_spans(detector_spans: Column) -> Column:
        term_spans = personal_data.find(text, TERM_KIND, _TERM, is_revealing)
        all_spans = F.concat(
            detector_spans, _uncovered_spans(term_spans, detector_spans)
        )
        return F.when(F.col(terms_col).isNotNull(), all_spans).otherwise(detector_spans)

    text = F.col("text")
    joined = docs.join(terms_by_text, F.xxhash64(text) == F.col(join_key), "left")
    return joined.withColumn(
        "spans", let(personal_data.detect(text), append_term_spans)
    ).drop(join_key, terms_col)


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Mask the spans found by `with_spans` in `text`, preserving all rows and columns.

    Each entity is replaced with a placeholder for its kind, such as [EMAIL]. Null text stays null.
    """

    def build_replacement(kind: Column, value: Column) -> Column:
        placeholder = (
            F.when(value.rlike(r"^\p{N}"), "[NUMBER]")
            .when(value.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[TERM]")
        )
        term_replacement = placeholder if policy.generalise else F.lit("")
        entity_replacement = F.concat(F.lit("["), F.upper(kind), F.lit("]"))
        return F.when(kind == TERM_KIND, term_replacement).otherwise(entity_replacement)

    annotated = with_spans(docs.select("text", F.struct("*").alias("row")), policy)
    masked = personal_data.mask(F.col("text"), F.col("spans"), build_replacement)
    return annotated.select(F.col("row").withField("text", masked).alias("row")).select(
        "row.*"
    )


def _find_terms_to_mask(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return the `text_hash` and `term_hash` of each term that reveals an entity in its text."""
    mentions = _extract_mentions(docs)
    n_docs = docs.count()
    texts = _tokenise_entity_texts(docs, mentions)
    # Entities that occur in exactly the same texts share their revealing terms, so deduplicate.
    entities = _entity_stats(mentions).dropDuplicates(["texts_hash", "with_entity"])

    terms = _explode_terms(texts)
    max_confidence = 1 - F.pow(F.min(_error_tolerance(policy)), F.count("*"))
    candidates = terms.groupBy("term_hash").agg(max_confidence.alias("surest"))
    candidates = candidates.filter(F.col("surest") >= policy.threshold).select(
        "term_hash"
    )
    terms = _with_document_counts(terms, docs, candidates)

    # A more frequent term misses the threshold even if it occurs in every document with the entity.
    max_doc_freq = F.pow("commonest_entity", policy.threshold) * n_docs ** (
        1 - policy.threshold
    )
    pairs = _candidate_pairs(
        terms,
        _with_entity_stats(mentions, entities, texts),
        F.col("with_term") < max_doc_freq + 1,
    )
    scored = _score_pairs(pairs, n_docs, policy)
    revealing = scored.filter(
        F.col("disclosure") * F.col("confidence") >= policy.threshold
    )
    pair_hash = F.xxhash64("entity", "term")
    revealing_hashes = broadcast_if_small(
        cut_lineage(revealing.select(pair_hash.alias("pair_hash")))
    )
    matched = pairs.withColumn("pair_hash", pair_hash).join(
        revealing_hashes, "pair_hash", "semi"
    )
    return cut_lineage(matched.select("text_hash", "term_hash").distinct())


def _uncovered_spans(term_spans: Column, detector_spans: Column) -> Column:
    """Return the term spans that are not fully contained in any detector span."""

    def get_detector_end(span: Column) -> Column:
        return F.when(span["kind"] != TERM_KIND, span["end"]).otherwise(0)

    def drop_covered(spans: Column) -> Column:
        max_ends = prefix_scan(F.transform(spans, get_detector_end), F.greatest)
        uncovered = F.zip_with(
            spans, max_ends, lambda span, end: F.when(span["end"] > end, span)
        )
        return F.array_compact(uncovered)

    # The sort is stable, so a detector span precedes a term span with the same start offset.
    sorted_spans = F.array_sort(
        F.concat(detector_spans, term_spans), lambda a, b: a["start"] - b["start"]
    )
    return let(sorted_spans, drop_covered)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text and `entity`, with the number of `copies` of the text."""
    text = F.col("text")

    def build_entity_keys(spans: Column, chars: Column) -> Column:
        def to_entity_key(span: Column) -> Column:
            value = F.lower(between(chars, span["start"], span["end"]))
            normalised = F.when(
                span["kind"].isin("card", "phone"), F.translate(value, " ().-", "")
            )
            return F.concat_ws(":", span["kind"], F.coalesce(normalised, value))

        return F.array_distinct(F.transform(spans, to_entity_key))

    def extract_entities(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0,
            let(code_points(text), lambda chars: build_entity_keys(spans, chars)),
        )

    entity = F.explode(let(personal_data.detect(text), extract_entities))
    mentions = docs.select(F.xxhash64(text).alias("text_hash"), entity.alias("entity"))
    mention_counts = mentions.groupBy("text_hash", "entity").agg(
        F.count("*").alias("copies")
    )
    return cut_lineage(mention_counts.withColumn("entity_hash", F.xxhash64("entity")))


def _entity_stats(mentions: DataFrame) -> DataFrame:
    """Return each entity's document frequency, distinct text count and a hash of those texts."""
    return mentions.groupBy("entity_hash").agg(
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("entity_texts"),
        F.bit_xor("text_hash").alias("texts_hash"),
    )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0))


def _tokenise_entity_texts(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Extract `terms` and name-like terms (`names`) from each distinct text with an entity."""
    text_hashes = broadcast_if_small(
        cut_lineage(mentions.select("text_hash").distinct())
    )
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    texts = texts.join(text_hashes, "text_hash", "semi").dropDuplicates(["text_hash"])
    names = F.transform(
        F.regexp_extract_all("text", F.lit(_NAME), 0), lambda name: F.lower(name)
    )
    terms = _extract_terms(F.col("text"))
    return cut_lineage(
        texts.select("text_hash", terms.alias("terms"), names.alias("names"))
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Return one row per text and `term`, with `is_name` set if it is name-like in that text."""
    term_groups = F.array(
        F.array_except("terms", "names"), F.array_intersect("terms", "names")
    )
    by_kind = texts.select(
        "text_hash", F.posexplode(term_groups).alias("kind", "terms")
    )
    terms = by_kind.selectExpr(
        "text_hash", "kind = 1 AS is_name", "explode(terms) AS term"
    )
    return terms.withColumn("term_hash", F.xxhash64("term"))


def _with_document_counts(
    terms: DataFrame, docs: DataFrame, term_hashes: DataFrame | None = None
) -> DataFrame:
    """Add each term's document frequency as `with_term`, filtering to `term_hashes` if given."""
    term_hashes = cut_lineage(
        terms.select("term_hash").distinct() if term_hashes is None else term_hashes
    )
    occurrences = docs.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
    occurrences = occurrences.select(F.xxhash64("term").alias("term_hash"))
    if term_hashes.count() <= BROADCAST_ROW_LIMIT:
        term_hashes = F.broadcast(term_hashes)
        occurrences = occurrences.join(term_hashes, "term_hash", "semi")
    doc_counts = occurrences.groupBy("term_hash").agg(F.count("*").alias("with_term"))
    doc_counts = cut_lineage(doc_counts.join(term_hashes, "term_hash", "semi"))
    return terms.join(broadcast_if_small(doc_counts), "term_hash")


def _with_entity_stats(
    mentions: DataFrame, entities: DataFrame, texts: DataFrame
) -> DataFrame:
    """Filter `mentions` to the given entities and add their `with_entity` and `overlap` stats.

    `overlap` is the probability that a term in one of the entity's texts also occurs in another.
    """
    checksums = F.transform("terms", lambda term: F.crc32(term.cast("binary")))
    sketch = F.slice(F.sort_array(F.array_distinct(checksums)), 1, _OVERLAP_TERMS)
    sketches = texts.select("text_hash", F.explode(sketch).alias("checksum"))
    text_counts = (
        mentions.join(sketches, "text_hash").groupBy("entity_hash", "checksum").count()
    )
    avg_other_texts = F.expr("sum(count * (count - 1)) / sum(count) AS others")
    stats = entities.join(
        text_counts.groupBy("entity_hash").agg(avg_other_texts), "entity_hash"
    ).selectExpr(
        "entity_hash",
        "with_entity",
        "nvl(try_divide(others, entity_texts - 1), 0) AS overlap",
    )
    return mentions.join(broadcast_if_small(cut_lineage(stats)), "entity_hash")


def _candidate_pairs(
    terms: DataFrame, mentions: DataFrame, is_candidate: Column
) -> DataFrame:
    """Pair each text's entities with its terms that satisfy `is_candidate`.

    The predicate may use `commonest_entity`, the highest document frequency of the text's entities.
    """
    text_stats = mentions.groupBy("text_hash").agg(
        F.max("with_entity").alias("commonest_entity"),
        F.ceil(F.count("*") / _ENTITIES_PER_SLICE).alias("slices"),
    )
    text_stats = broadcast_if_small(cut_lineage(text_stats))
    salt = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    terms = (
        terms.join(text_stats, "text_hash")
        .filter(is_candidate)
        .withColumn("slice", salt)
    )
    mentions = mentions.join(text_stats, "text_hash")
    mentions = mentions.withColumn("slice", F.pmod("entity_hash", "slices"))
    return terms.join(
        mentions.drop("commonest_entity", "slices"), ["text_hash", "slice"]
    )


def _score_pairs(pairs: DataFrame, n_docs: int, policy: Policy) -> DataFrame:
    pair_stats = pairs.groupBy(
        "entity", "term", "with_entity", "with_term", "overlap"
    ).agg(
        F.sum("copies").alias("with_both"),
        F.count("*").alias("texts"),
        F.min(_error_tolerance(policy)).alias("doubt"),
    )
    entity_ic = F.log(n_docs / F.col("with_entity"))
    conditional_ic = F.log(F.col("with_term") / F.col("with_both"))
    # An entity that occurs in every document has zero information content, so its disclosure is 0.
    disclosure = F.coalesce(1 - F.try_divide(conditional_ic, entity_ic), F.lit(0.0))
    effective_support = F.expr("texts / (1 + (texts - 1) * overlap)")
    confidence = 1 - F.pow("doubt", effective_support)
    return pair_stats.select(
        "entity",
        "term",
        "texts",
        disclosure.alias("disclosure"),
        confidence.alias("confidence"),
    )


def _error_tolerance(policy: Policy) -> Column:
    return F.when(F.col("is_name"), policy.name_doubt).otherwise(policy.word_doubt)
