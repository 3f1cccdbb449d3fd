"""Redact personal data (PII) and the terms that could re-identify it.

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers.
Masking an entity is not enough if a nearby name or street is unique in the corpus. Following
Sanchez and Batet's C-sanitisation, corpus statistics measure how much each term t discloses about
an entity c:

    information(c) = log2(N / n(c))        pmi(c, t) = log2(N n(c, t) / (n(c) n(t)))

where n is the document frequency. A term is disclosive if pmi >= information / alpha. It is
replaced by a generalisation common enough to stay below that threshold, or otherwise removed. Only
built-in Spark functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    first,
    forall,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from farelake.llm.columns import (
    between,
    encode_fixed_width,
    let,
    empty_if_null,
    prefix_scan,
    sha256,
)
from farelake.llm.spans import (
    find_matches,
    find_pattern_spans,
    placeholder,
    redact_spans,
    sort_spans,
    span,
)
from farelake.runtime import materialize

ENTITY_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}++"


def stem(term: Column) -> Column:
    """Generalise a term to its first three characters plus `*`, or null if that is no shorter."""
    return when(length(term) > 4, concat(left(term, lit(3)), lit("*")))


def sanitise(
    docs: DataFrame,
    alpha: float = 1.25,
    reach: int | None = None,
    min_support: int = 1,
    generalise: Callable[[Column], Column] = stem,
) -> DataFrame:
    """Return each row's `doc_id`, `spans` with their `replacement`, and sanitised `text`.

    Spans are ordered by kind (`email`, `ip`, `card`, `phone`, `term`), then by start. A term
    co-occurs with an entity if it appears anywhere in the same text or, when `reach` is set, within
    that many code points of it. A disclosive term is replaced throughout each text where they
    co-occur, except inside entities, which are already masked. Texts without entities are
    unchanged.

    A larger `alpha` is stricter. `generalise` maps a lowercase term to a broader one, or to null.
    `min_support` is the number of distinct texts in which a pair must co-occur. It defaults to 1
    because anyone with access to the corpus can re-identify an entity from a rare word.

    Null text is treated as empty. Every row counts as a document and gets its own result, including
    duplicate rows and rows with null or duplicate ids. Empty input produces empty output. Other
    columns are ignored.
    """
    text = col("text")
    texts = docs.select("doc_id", empty_if_null("text").alias("text"))
    scanned = texts.withColumn("entities", find_entity_spans(text))
    pii_docs = materialize(
        scanned.filter("size(entities) > 0").withColumn("digest", sha256(text))
    )
    cooccurrences = materialize(
        _find_document_cooccurrences(pii_docs)
        if reach is None
        else _find_window_cooccurrences(pii_docs, reach)
    )
    disclosive_terms = materialize(
        _find_disclosive_terms(texts, cooccurrences, alpha, min_support, generalise)
    )
    # A term near several entities is removed if its generalisation is disclosive for any of them.
    replacements = materialize(
        cooccurrences.join(disclosive_terms, ["entity", "term"])
        .groupBy("digest", "term")
        .agg(F.min("replacement").alias("replacement"))
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("term", "replacement"))).alias("swaps"))
    )

    masks = transform(
        "entities", lambda one: one.withField("replacement", placeholder(one))
    )
    term_spans = _filter_unmasked_terms(_find_term_spans(text, col("swaps")), masks)
    sanitised = redact_spans(text, col("spans"), lambda one: one["replacement"])
    redacted_docs = (
        pii_docs.join(replacements, "digest", "left")
        .withColumn("spans", concat(masks, term_spans))
        .select("doc_id", "spans", sanitised.alias("text"))
    )
    clean_docs = scanned.filter("size(entities) = 0")
    return redacted_docs.unionByName(
        clean_docs.select("doc_id", array().alias("spans"), "text")
    )


def find_entity_spans(text: Column) -> Column:
    """Find the email, IP, card and phone spans in a text, ordered by kind and then by start."""

    def is_ip_address(value: Column) -> Column:
        return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)

    def is_card(value: Column) -> Column:
        digits = _extract_digits(value)
        return length(digits).between(13, 19) & call_function("luhn_check", digits)

    def is_phone(value: Column) -> Column:
        return length(_extract_digits(value)).between(9, 15)

    email_spans = find_pattern_spans(text, "email", _EMAIL_PATTERN)
    numeric_spans = concat(
        find_pattern_spans(text, "ip", _IP_PATTERN, is_ip_address),
        find_pattern_spans(text, "card", _CARD_PATTERN, is_card),
        find_pattern_spans(text, "phone", _PHONE_PATTERN, is_phone),
    )
    return concat(
        when(text.contains("@"), email_spans).otherwise(array()),
        when(text.rlike("[0-9]"), numeric_spans).otherwise(array()),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _find_document_cooccurrences(pii_docs: DataFrame) -> DataFrame:
    """Return every (`entity`, `term`) pair in each distinct text, with its `digest` and `copies`.

    Entities that occur in exactly the same texts have identical counts, so they are merged under a
    hash of those texts. A contact directory then yields one row per term rather than one per term
    and person.
    """
    mentions = materialize(
        pii_docs.select(
            "digest", explode(_map_entities(_hash_entity)).alias("own")
        ).distinct()
    )
    entity_groups = mentions.groupBy("own").agg(
        bit_xor(xxhash64("digest")).alias("entity")
    )
    entities = (
        mentions.join(materialize(entity_groups), "own")
        .select("digest", "entity")
        .distinct()
    )
    return (
        pii_docs.groupBy("digest")
        .agg(count("*").alias("copies"), first("text").alias("text"))
        .select("digest", "copies", _distinct_terms(col("text")).alias("terms"))
        .join(entities, "digest")
        .select("digest", "copies", "entity", explode_outer("terms").alias("term"))
    )


def _map_entities(fn: Callable[[Column, Column], Column]) -> Column:
    """Apply `fn` to the fixed-width encoded text and each entity span."""
    return let(
        encode_fixed_width(col("text")),
        lambda points: transform("entities", lambda one: fn(points, one)),
    )


def _hash_entity(points: Column, one: Column) -> Column:
    value = between(points, one["start"], one["end"])
    kind = one["kind"]
    normalised = when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        lower(value)
    )
    return xxhash64(kind, normalised)


def _find_window_cooccurrences(pii_docs: DataFrame, reach: int) -> DataFrame:
    """Return the (`entity`, `term`) pairs within `reach` code points in each distinct text.

    Rows include the text's `digest` and `copies`. An entity with no terms in its window still gets
    a row, with a null term.
    """

    def extract_context(points: Column, one: Column) -> Column:
        start, end = one["start"], one["end"]
        # Read one character past the window to detect whether the outermost term is truncated.
        before = between(points, greatest(start - reach - 1, lit(0)), start)
        after = between(points, end, end + reach + 1)
        contexts = (
            when(
                length(context) > reach, regexp_replace(context, pattern, "")
            ).otherwise(context)
            for context, pattern in (
                (before, rf"\A{_TERM_PATTERN}"),
                (after, rf"{_TERM_PATTERN}\z"),
            )
        )
        terms = _distinct_terms(concat_ws(" ", *contexts))
        return struct(_hash_entity(points, one).alias("entity"), terms.alias("terms"))

    return (
        pii_docs.groupBy("digest")
        .agg(
            count("*").alias("copies"),
            *(first(c).alias(c) for c in ("text", "entities")),
        )
        .select("digest", "copies", inline(_map_entities(extract_context)))
        .select("digest", "copies", "entity", explode_outer("terms").alias("term"))
        .distinct()
    )


def _find_disclosive_terms(
    docs: DataFrame,
    cooccurrences: DataFrame,
    alpha: float,
    min_support: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return each disclosive (`entity`, `term`) pair with the term's `replacement`."""

    def count_with_min_support(df: DataFrame, *keys: str, name: str) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            F.sum("copies").alias(name), count("*").alias("texts")
        )
        return counts.filter(col("texts") >= min_support).drop("texts")

    num_docs = float(docs.count())

    def information(count_column: str) -> Column:
        return log2(num_docs / col(count_column))

    term_counts = materialize(
        docs.select(explode(_distinct_terms(col("text"))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
        .filter(col("with_term") >= min_support)
        .withColumn("broader", generalise(col("term")))
    )
    # A generalisation is at least as frequent as any term it covers, and its PMI with an entity
    # cannot exceed its own information content.
    generalised_counts = term_counts.groupBy("broader").agg(
        F.max("with_term").alias("with_broader")
    )
    mentions = cooccurrences.drop("term").distinct()
    entity_counts = materialize(
        count_with_min_support(mentions, "entity", name="with_entity")
    )

    pmi = (
        information("with_entity") + information("with_term") - information("with_both")
    )
    threshold = information("with_entity") / alpha
    replacement = when(
        information("with_broader") < threshold, col("broader")
    ).otherwise("")
    return (
        count_with_min_support(cooccurrences, "entity", "term", name="with_both")
        .join(entity_counts, "entity")
        .join(term_counts, "term")
        .filter((threshold > 0) & (pmi >= threshold - 1e-9))
        .join(materialize(generalised_counts), "broader", "left")
        .select("entity", "term", replacement.alias("replacement"))
    )


def _filter_unmasked_terms(term_spans: Column, masks: Column) -> Column:
    """Drop term spans contained in a mask.

    If a term extends into a mask, the mask's placeholder is appended to the term's replacement.
    """

    def filter_spans(sorted_spans: Column, max_mask_ends: Column) -> Column:
        def resolve_overlap(one: Column, i: Column) -> Column:
            next_span = get(sorted_spans, i + 1)
            suffix = when(next_span["start"] < one["end"], next_span["replacement"])
            merged = one.withField(
                "replacement", concat_ws("", one["replacement"], suffix)
            )
            return when(one["end"] > max_mask_ends[i], merged)

        return F.filter(
            transform(sorted_spans, resolve_overlap), lambda one: one.isNotNull()
        )

    def sweep(sorted_spans: Column) -> Column:
        mask_ends = transform(
            sorted_spans, lambda one: (one["kind"] != "term").cast("int") * one["end"]
        )
        return let(
            prefix_scan(mask_ends, greatest),
            lambda max_mask_ends: filter_spans(sorted_spans, max_mask_ends),
        )

    return let(sort_spans(concat(masks, term_spans), lambda one: one["start"]), sweep)


def _find_term_spans(text: Column, replacements: Column) -> Column:
    def find_replacement(term: Column) -> Column:
        """Binary-search the sorted replacements, since a Spark map lookup is a linear scan."""

        def advance(low: Column, bit: Column) -> Column:
            probe = low + call_function("shiftleft", lit(1), bit)
            return when(get(replacements, probe)["term"] <= term, probe).otherwise(low)

        bits = sequence(log2(size(replacements) + 1).cast("int"), lit(0))
        candidate = replacements[aggregate(bits, lit(0), advance)]
        return let(
            candidate, lambda entry: when(entry["term"] == term, entry["replacement"])
        )

    def build_term_span(word: Column) -> Column:
        replacement = let(lower(word["value"]), find_replacement)
        return span("term", word["start"], word["end"]).withField(
            "replacement", replacement
        )

    term_spans = transform(find_matches(text, _TERM_PATTERN), build_term_span)
    disclosive_spans = F.filter(term_spans, lambda one: one["replacement"].isNotNull())
    return when(replacements.isNotNull(), disclosive_spans).otherwise(array())
