"""Redaction of personally identifiable information (PII) and the terms that disclose it.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and
phone numbers. Masking them is not enough if a surname or street name only ever occurs next to one,
so corpus statistics estimate the fraction of an entity's information each nearby term discloses
(Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"):

    disclosure = log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

The score is 0 for an independent term and 1 for a term that never occurs without the entity. Terms
that reach the threshold are generalised to a prefix throughout the corpus. If the prefix also
reaches the threshold, the term is redacted entirely.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_union,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from riskloom import runtime
from riskloom.errors import ConfigurationError
from riskloom.functions.columns import let
from riskloom.llm import documents
from riskloom.llm.documents import KEY, TEXT
from riskloom.llm.spans import (
    split_into_blocks,
    substring_from_blocks,
    find_match_spans,
    replace_spans,
)
from riskloom.operators.joins import Lookup, materialize_lookup, join_lookup

TERM = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHARACTER}+"
_BYTES_PER_LISTED_TERM = 100


@dataclass(frozen=True)
class DisclosureSettings:
    """Settings for detecting and generalising terms that disclose an entity.

    ``threshold``: minimum disclosure score at which a term is replaced.
    ``context_chars``: size of the co-occurrence window on each side of an entity, in characters.
    ``min_texts``: minimum number of distinct texts in which the term and entity must co-occur.
        With a value of 1, any rare word would qualify.
    ``general_chars``: length of the prefix that a generalised term keeps.
    """

    threshold: float = 0.95
    context_chars: int = 60
    min_texts: int = 2
    general_chars: int = 2

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.context_chars, self.general_chars) < 1
        ):
            raise ConfigurationError(
                "The threshold must lie in (0, 1] and lengths be positive"
            )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(digits: Column) -> Column:
    """Check that the number has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return length(digits).between(13, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class _EntityRecognizer:
    """The regex, normaliser and validator for one entity type."""

    pattern: str
    standard_form: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


# Lookbehinds and possessive quantifiers do not affect the matches. They prevent backtracking so
# that matching stays linear on long runs of characters.
_ENTITY_RECOGNIZERS = {
    "email": _EntityRecognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lower,
        isnotnull,
    ),
    "ip": _EntityRecognizer(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lower, _is_ip_address
    ),
    "card": _EntityRecognizer(
        r"[0-9](?:[\x20-]?[0-9])++", _extract_digits, _is_card_number
    ),
    "phone": _EntityRecognizer(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _extract_digits,
        lambda digits: length(digits).between(9, 15),
    ),
}
ENTITY_KINDS = tuple(_ENTITY_RECOGNIZERS)


def find_entity_spans(text: Column) -> Column:
    """Return PII spans with their ``kind`` and ``entity``, ordered by kind and then by start.

    Each recognizer finds its leftmost non-overlapping matches and drops those that fail validation.
    """

    def find_valid_spans(kind: str, recognizer: _EntityRecognizer) -> Column:
        def to_entity_span(match: Column) -> Column:
            entity = recognizer.standard_form(match["value"]).alias("entity")
            return struct(lit(kind).alias("kind"), *_span_bounds(match), entity)

        candidates = transform(
            find_match_spans(text, recognizer.pattern), to_entity_span
        )
        return F.filter(candidates, lambda span: recognizer.is_valid(span["entity"]))

    return concat(
        *(
            find_valid_spans(kind, recognizer)
            for kind, recognizer in _ENTITY_RECOGNIZERS.items()
        )
    )


def find_disclosive_terms(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return each disclosive ``term``, lowercased, with its ``disclosure`` and ``replacement``.

    Probabilities are estimated as fractions of all rows. An entity present in every row carries no
    information, so no term can disclose it.
    """
    return _classify_terms(docs, settings)[0]


def sanitise(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Sanitise each document's text and add the ``spans`` of the original that were replaced.

    Each span has a ``kind``, ``start``, ``end`` and ``replacement``. Entity spans come first, in
    ``find_entity_spans`` order, followed by spans of kind ``term`` ordered by start. Spans may
    overlap. Null text becomes an empty string. Each input row produces one output row, and
    duplicate rows get identical results.
    """
    words = (
        docs.select(documents.document_key(), TEXT)
        .select(KEY, posexplode(_extract_words(col(TEXT))).alias("word_no", TERM))
        .withColumn(TERM, lower(TERM))
    )
    disclosive_terms, common_safe_terms = _classify_terms(docs, settings)
    disclosive_terms = materialize_lookup(disclosive_terms)
    if not disclosive_terms.fits_broadcast:
        # A few common safe terms make up most of any text, so filter them out before the shuffle.
        words = join_lookup(
            words, materialize_lookup(common_safe_terms), [TERM], "left_anti"
        )
    replacements = (
        join_lookup(words, disclosive_terms, [TERM], "inner")
        .groupBy(KEY)
        .agg(sort_array(collect_set(struct("word_no", "replacement"))).alias("changes"))
    )
    text = documents.null_to_empty(documents.field(TEXT))
    spans = concat(
        transform(find_entity_spans(text), _mask_span),
        _term_spans(text, col("changes")),
    )
    annotated = join_lookup(
        documents.pack_documents(docs), materialize_lookup(replacements), [KEY]
    ).withColumn("spans", spans)
    return documents.unpack_documents(
        annotated, text=replace_spans(text, annotated.spans), spans=annotated.spans
    )


def _classify_terms(
    docs: DataFrame, settings: DisclosureSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the disclosive terms, and the most frequent safe terms that fit in a broadcast."""
    co_occurrences = _count_co_occurrences(docs, settings)
    frequencies = _count_document_frequencies(
        docs, materialize_lookup(co_occurrences.select("form").distinct()), settings
    )
    entity_information = log(docs.count() / col("with_entity"))
    conditional_information = log(col("count") / col("together"))
    disclosive_forms = materialize_lookup(
        join_lookup(co_occurrences, frequencies, ["form"], "inner")
        .groupBy("form")
        .agg(
            F.max(1 - try_divide(conditional_information, entity_information)).alias(
                "disclosure"
            )
        )
        .filter(col("disclosure") >= settings.threshold)
    )

    terms = disclosive_forms.rows.filter(~col("form").endswith("*")).withColumnRenamed(
        "form", TERM
    )
    terms = terms.withColumn("form", _generalise_term(col(TERM), settings))
    unsafe_forms = disclosive_forms.narrowed(
        disclosive_forms.rows.select("form", lit(True).alias("unsafe"))
    )
    can_generalise = isnull("unsafe") & (length(TERM) > settings.general_chars)
    replacement = (
        when(can_generalise, col("form"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement")
    )
    disclosive_terms = join_lookup(terms, unsafe_forms, ["form"]).select(
        TERM, "disclosure", replacement
    )

    max_broadcast_terms = (
        runtime.get_broadcast_threshold(docs.sparkSession) // _BYTES_PER_LISTED_TERM
    )
    relative_frequency = col("count") / frequencies.rows.select(F.sum("count")).scalar()
    common_forms = frequencies.rows.filter(
        relative_frequency * max_broadcast_terms >= 1
    )
    return disclosive_terms, common_forms.join(
        disclosive_forms.rows, "form", "left_anti"
    ).select("form").toDF(TERM)


def _count_document_frequencies(
    docs: DataFrame, candidate_forms: Lookup, settings: DisclosureSettings
) -> Lookup:
    """Count the rows containing each candidate ``form``. Only partial aggregates are shuffled."""
    forms = docs.select(explode(_extract_term_forms(col(TEXT), settings)).alias("form"))
    if candidate_forms.fits_broadcast:
        return materialize_lookup(
            join_lookup(forms, candidate_forms, ["form"], "left_semi")
            .groupBy("form")
            .count()
        )
    return materialize_lookup(
        forms.groupBy("form").count().join(candidate_forms.rows, "form")
    )


def _count_co_occurrences(docs: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """Count co-occurrences for each ``entity`` and ``form``.

    ``together`` counts the rows where they co-occur, and ``with_entity`` all rows with the entity.
    """
    mentions = (
        docs.select(xxhash64(TEXT).alias("text_hash"), TEXT)
        .select(
            "text_hash", inline(_extract_mentions(col(TEXT), settings.context_chars))
        )
        .groupBy("text_hash", "entity", "start", "context")
        .count()
    )
    # Append a null form as a sentinel so the same aggregation yields each entity's total count.
    forms = array_append(
        _extract_term_forms(col("context"), settings), lit(None).cast("string")
    )
    counts = runtime.stage(
        mentions.withColumn("form", explode(forms))
        .select("entity", "form", "text_hash", "count")
        .distinct()
        .groupBy("entity", "form")
        .agg(F.sum("count").alias("together"), count("*").alias("texts"))
        .filter(col("texts") >= settings.min_texts),
        "co-occurrences",
    )
    entity_counts = counts.filter(isnull("form")).select(
        "entity", col("together").alias("with_entity")
    )
    return join_lookup(
        counts.filter(isnotnull("form")),
        materialize_lookup(entity_counts),
        ["entity"],
        "inner",
    )


def _extract_mentions(text: Column, context_chars: int) -> Column:
    """Return the ``entity`` hash, ``start`` and surrounding ``context`` of each entity span."""

    def build_mention(span: Column, blocks: Column) -> Column:
        # Read one extra character per side to detect and drop words truncated by the window.
        before = substring_from_blocks(
            blocks, span["start"], span["start"] + context_chars + 1
        )
        after = substring_from_blocks(
            blocks, span["end"] + context_chars + 1, span["end"] + 2 * context_chars + 2
        )
        partial_word_pattern = (
            f"^{_TERM_PATTERN}|(?<!{_TERM_CHARACTER}){_TERM_PATTERN}+\\z"
        )
        return struct(
            xxhash64(span["kind"], span["entity"]).alias("entity"),
            span["start"].alias("start"),
            regexp_replace(
                concat_ws(" ", before, after), partial_word_pattern, ""
            ).alias("context"),
        )

    def with_context(spans: Column) -> Column:
        padding = lit(" " * (context_chars + 1))
        padded_blocks = split_into_blocks(concat(padding, text, padding))
        mentions = let(
            padded_blocks,
            lambda blocks: transform(spans, lambda span: build_mention(span, blocks)),
        )
        return when(size(spans) > 0, mentions)

    return let(find_entity_spans(text), with_context)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _generalise_term(term: Column, settings: DisclosureSettings) -> Column:
    return concat(substring(term, 1, settings.general_chars), lit("*"))


def _extract_term_forms(text: Column, settings: DisclosureSettings) -> Column:
    """Return the distinct lowercase terms of a text and their generalised forms."""

    def with_generalised_forms(terms: Column) -> Column:
        return array_union(
            terms, transform(terms, lambda term: _generalise_term(term, settings))
        )

    return let(
        transform(array_distinct(_extract_words(text)), lower), with_generalised_forms
    )


def _span_bounds(span: Column) -> tuple[Column, Column]:
    return span["start"].alias("start"), span["end"].alias("end")


def _mask_span(span: Column) -> Column:
    mask = concat(lit("["), upper(span["kind"]), lit("]"))
    return struct(
        span["kind"].alias("kind"), *_span_bounds(span), mask.alias("replacement")
    )


def _term_spans(text: Column, changes: Column) -> Column:
    """Return spans for the word indices in ``changes``, or an empty array if it is null."""

    def build_spans(word_spans: Column) -> Column:
        def to_term_span(change: Column) -> Column:
            bounds = _span_bounds(word_spans[change["word_no"]])
            replacement = change["replacement"]
            return struct(
                lit(TERM).alias("kind"), *bounds, replacement.alias("replacement")
            )

        return transform(changes, to_term_span)

    spans = let(find_match_spans(text, _TERM_PATTERN), build_spans)
    return when(changes.isNotNull(), spans).otherwise(array())
