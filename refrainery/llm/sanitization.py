"""Masking of personal data, and of the words that would give it away, with built-in functions only.

Patterns find the identifiers. Masking them is not enough where a name or a key that goes with one stays behind,
in the same text or in any other. ``disclosure`` finds those terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrainery.execution import (
    broadcast_if_small,
    repartition_if_small,
    estimate_table_bytes,
)
from refrainery.llm.disclosure import (
    STEM_LETTERS,
    TERM_PATTERN,
    find_disclosing_terms,
    find_high_entropy_terms,
    stem,
    count_document_frequencies,
    extract_terms,
)
from refrainery.llm.frames import ScratchSpace, join_lookup, materialize, text_key
from refrainery.llm.spans import (
    bind,
    max_preceding_ends,
    find_match_spans,
    replace_spans,
)

# The look-behinds and possessive quantifiers change no match. They keep the time linear and the stack flat.
IDENTIFIER_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERALISED, REMOVED = "generalised", "removed"
SPAN_KINDS = (*IDENTIFIER_PATTERNS, GENERALISED, REMOVED)
SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def find_identifiers(text: Column) -> Column:
    """The e-mail addresses, IPv4 addresses, card and phone numbers of a text, as (start, end, kind, value).

    Each kind takes its leftmost non-overlapping matches, and drops those that fail its check: address parts of
    at most 255, 16 to 19 card digits that pass the Luhn test, and 8 to 15 phone digits. Kinds may overlap.
    """

    def of_kind(kind: str) -> Column:
        valid = F.filter(
            find_match_spans(text, IDENTIFIER_PATTERNS[kind]),
            lambda match: _is_valid(kind, match["value"]),
        )
        return F.transform(
            valid,
            lambda m: _record(
                start=m["start"], end=m["end"], kind=F.lit(kind), value=m["value"]
            ),
        )

    return F.concat(*map(of_kind, IDENTIFIER_PATTERNS))


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."),
            lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
        )
    if kind == "card":
        return bind(
            digits,
            lambda known: F.when(
                F.length(known).between(16, 19), _passes_luhn(known)
            ).otherwise(False),
        )
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weighted
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def sanitize(
    docs: DataFrame,
    disclosure: float = 0.9,
    min_support: int = 2,
    key_bits: float = 24.0,
    text: str = "text",
) -> DataFrame:
    """Add ``spans`` (start, end, kind, replacement; in code points, by start) and ``clean_text`` with them replaced.

    Every identifier is a protected entity, and is replaced by its kind, as in ``[EMAIL]``. A term is risky if it
    reveals at least the share ``disclosure`` of an entity's information, and the two are seen together in at least
    ``min_support`` independent texts. It is generalised to its first letters, or removed if even they are risky. That
    happens in every text, whether or not it names the entity. A long string of letters and digits that is ``key_bits``
    likelier to be random than a word of the corpus is a key, and is removed even if it is seen once.

    A null or empty text has no spans and stays as it is. Texts are read whole, and all of them count towards the
    probabilities. Repeated rows get equal results; like near copies, they are together one sighting of an entity.
    Overlapping spans are replaced as one, under the first's kind. An empty table stays empty. Other columns pass
    through, except that a result replaces one of its name.
    """
    if not 0 < disclosure <= 1 or min_support < 1:
        raise ValueError(
            "the disclosure must be above 0 and at most 1, and the support at least 1"
        )
    texts = repartition_if_small(docs.select(F.col(text).alias("text")))
    with ScratchSpace(docs.sparkSession) as scratch:
        suspects = (
            texts.filter(F.col("text").rlike("[0-9@]"))
            .groupBy("text")
            .agg(F.count("*").alias("copies"))
        )
        found = suspects.select(
            text_key("text").alias("key"),
            "*",
            find_identifiers(F.col("text")).alias("identifiers"),
        )
        named = scratch.table(found).filter(F.size("identifiers") > 0)
        naming = named.select(
            "key", "text", "copies", _distinct_entities("identifiers").alias("entities")
        )
        frequencies = scratch.table(count_document_frequencies(texts))
        risky = scratch.table(
            find_disclosing_terms(
                naming, frequencies, docs.count(), disclosure, min_support, scratch
            )
        )
        treatments = scratch.table(
            _assign_redaction_actions(
                risky, find_high_entropy_terms(frequencies, key_bits, scratch)
            )
        )
        findings = materialize(
            named.select("key", "identifiers").join(
                _find_terms_to_redact(texts, treatments), "key", "full"
            )
        )

    marked, name = join_lookup(docs, text_key(text), findings)
    marked = marked.withColumn(
        name,
        _build_redaction_spans(
            F.col(text), F.col(name)["identifiers"], F.col(name)["terms"]
        ),
    )
    cleaned = replace_spans(F.col(text), F.col(name), lambda span: span["replacement"])
    return marked.withColumns({"spans": F.col(name), "clean_text": cleaned}).drop(name)


def _record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _distinct_entities(found: str) -> Column:
    """The distinct entities among identifiers, whatever their case and spacing."""

    def entity(one: Column) -> Column:
        digits = F.regexp_replace(one["value"], "[^0-9]", "")
        spelling = F.when(one["kind"].isin("card", "phone"), digits).otherwise(
            F.lower(one["value"])
        )
        return F.concat_ws(":", one["kind"], spelling)

    return F.array_distinct(F.transform(found, entity))


def _assign_redaction_actions(risky: DataFrame, keys: DataFrame) -> DataFrame:
    """(term, kind): whether each risky term and each key is generalised or removed."""
    stemmed = risky.withColumn("stem", stem(F.col("term")))
    stemmed = stemmed.join(
        risky.selectExpr("term AS stem", "true AS stem_is_risky"), "stem", "left"
    )
    can_stay = (
        F.col("stem_is_risky").isNull() & (F.length("term") > STEM_LETTERS)
    ).alias("can_stay")
    judged = stemmed.select("term", can_stay).union(keys.select("term", F.lit(False)))
    return judged.groupBy("term").agg(
        F.when(F.bool_and("can_stay"), GENERALISED).otherwise(REMOVED).alias("kind")
    )


def _find_terms_to_redact(texts: DataFrame, treatments: DataFrame) -> DataFrame:
    """(key, terms): the terms of each text that are to be treated, as their ``place`` among its terms and ``kind``."""
    split = texts.select(
        text_key("text").alias("key"), extract_terms("text").alias("terms")
    )
    terms = split.select("key", F.posexplode_outer("terms").alias("place", "term"))
    found = terms.join(
        broadcast_if_small(
            treatments, treatments.agg(estimate_table_bytes("term")).first()[0]
        ),
        "term",
    )
    return (
        found.drop("term")
        .distinct()
        .groupBy("key")
        .agg(F.collect_list(F.struct("place", "kind")).alias("terms"))
    )


def _build_redaction_spans(text: Column, found: Column, treated: Column) -> Column:
    """The spans of the identifiers ``found`` in a text, and of its ``treated`` terms outside them."""

    def masked(one: Column) -> Column:
        mask = F.concat(F.lit("["), F.upper(one["kind"]), F.lit("]"))
        return _record(
            start=one["start"], end=one["end"], kind=one["kind"], replacement=mask
        )

    def replaced(term: Column, kind: Column) -> Column:
        replacement = F.when(kind == GENERALISED, stem(term["value"])).otherwise("")
        return _record(
            start=term["start"], end=term["end"], kind=kind, replacement=replacement
        )

    def located(terms: Column) -> Column:
        return F.transform(
            treated, lambda one: replaced(terms[one["place"]], one["kind"])
        )

    def is_term(span: Column) -> Column:
        return span["kind"].isin(GENERALISED, REMOVED)

    def outside_identifiers(spans: Column) -> Column:
        kept = F.zip_with(
            spans,
            max_preceding_ends(spans),
            lambda s, end: F.when(~is_term(s) | (s["end"] > end), s),
        )
        return F.filter(kept, lambda span: span.isNotNull())

    parts = F.transform(found, masked), F.when(
        treated.isNotNull(), bind(find_match_spans(text, TERM_PATTERN), located)
    )
    both = F.concat(*(F.coalesce(part, F.array().cast(SPANS_SCHEMA)) for part in parts))
    keyed = F.transform(
        both,
        lambda s: _record(
            start=s["start"], later=is_term(s), shorter=-s["end"], span=s
        ),
    )
    return bind(F.sort_array(keyed)["span"], outside_identifiers)
