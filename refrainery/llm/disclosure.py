"""Which terms of a corpus give a protected entity away, with built-in functions only.

As in C-sanitisation (Sánchez and Batet, 2016), a term is risky if its pointwise mutual information with an entity
reaches a given share of the entity's own information content. For a term in ``term_docs`` of ``total`` documents and
an entity in ``entity_docs``, of which ``both`` hold the term, that is the same as

    term_docs <= (both - DISCOUNT) * (total / entity_docs) ** (1 - disclosure).

Since ``both <= entity_docs``, this bounds the frequency of a risky term before any pair is formed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from refrainery.execution import repartition_full_width
from refrainery.llm.frames import ScratchSpace
from refrainery.llm.spans import bind

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A term is generalised to its first letters.
STEM_LETTERS, STEM_MARK = 2, "…"
# Taken off every joint count, as a pair is looked at only because it has been seen.
DISCOUNT = 0.5
# A text is a near copy of those that hold this many of its sampled passages.
PASSAGE_TERMS = 5
SAMPLED_PASSAGES = 48
SHARED_PASSAGES = 16
# Decimal weights add up the same in any order. They are rounded up, so that three thirds make a whole.
WEIGHT_DECIMALS = 12
# A text that names more entities than this is a directory.
DIRECTORY_ENTITIES = 16
# Keys are made of ASCII letters and digits.
KEY_CHARACTER = "[a-z0-9]"
KEY_ALPHABET = 36
SHORTEST_KEY = 16


def extract_terms(text: str) -> Column:
    """The lower-cased terms of a text, in order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda term: F.lower(term)
    )


def stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, STEM_LETTERS), F.lit(STEM_MARK))


def count_document_frequencies(texts: DataFrame) -> DataFrame:
    """(term, docs): how many of the ``texts`` hold each term and each generalisation of one."""
    return (
        texts.select(_explode_terms_and_stems("text"))
        .groupBy("term")
        .agg(F.count("*").alias("docs"))
    )


def find_high_entropy_terms(
    frequencies: DataFrame, key_bits: float, scratch: ScratchSpace
) -> DataFrame:
    """The long ``term``s whose pairs of characters are ``key_bits`` likelier by chance than in the corpus's words.

    Such a term, a token or a password hash, singles its text out even if it is seen only once.
    """
    pair = F.explode(
        F.array_distinct(
            F.regexp_extract_all("term", F.lit(f"(?=({KEY_CHARACTER}{{2}}))"))
        )
    ).alias("pair")
    is_long = F.length("term") >= SHORTEST_KEY
    usual = frequencies.filter(~is_long & ~F.col("term").endswith(STEM_MARK)).select(
        pair, "docs"
    )
    usual = scratch.table(usual.groupBy("pair").agg(F.sum("docs").alias("uses")))
    mean_uses = (usual.agg(F.sum("uses")).first()[0] or 0) / KEY_ALPHABET**2
    spelled = frequencies.filter(
        is_long & F.col("term").rlike(rf"\A{KEY_CHARACTER}++\z")
    ).select("term", pair)
    surprise = math.log2(mean_uses + 0.5) - F.log2(F.coalesce("uses", F.lit(0)) + 0.5)
    scored = (
        spelled.join(F.broadcast(usual), "pair", "left")
        .groupBy("term")
        .agg(F.sum(surprise).alias("bits"))
    )
    return scored.filter(F.col("bits") >= key_bits).select("term")


def find_disclosing_terms(
    named: DataFrame,
    frequencies: DataFrame,
    total: int,
    disclosure: float,
    min_support: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """The ``term``s and stems that disclose an entity of the distinct ``named`` texts (key, text, copies, entities).

    ``frequencies`` and ``total`` describe the whole corpus. Term and entity must meet in ``min_support`` sightings,
    where all copies and near copies of a text that names the entity make about one.
    """
    mentions = named.select("key", F.explode("entities").alias("entity"))
    recurring = mentions.groupBy("entity").count().filter(F.col("count") >= min_support)
    # Here and below, a rebalance or a stored side lets adaptive execution split the join on a frequent key.
    mentions = scratch.table(
        mentions.join(recurring.hint("rebalance"), "entity", "left_semi")
    )
    texts = _with_similarity_weights(
        scratch.table(named.join(mentions, "key", "left_semi").drop("entities")),
        scratch,
    )
    surplus = F.sum("copies") - F.sum("weight")
    rule = DisclosureThreshold(
        total - float(texts.agg(surplus).first()[0] or 0), disclosure, min_support
    )

    mentions = mentions.join(texts.select("key", "weight"), "key")
    entities = mentions.groupBy("entity").agg(F.sum("weight").alias("entity_docs"))
    mentions = mentions.join(
        entities.filter(F.col("entity_docs") >= min_support).hint("rebalance"), "entity"
    )
    mentions = scratch.table(mentions.drop("weight"))
    sizes = mentions.groupBy("key").agg(
        F.count("*").alias("entities"), F.max("entity_docs").alias("largest")
    )

    held = scratch.table(
        texts.select("key", "copies", "weight", _explode_terms_and_stems("text"))
    )
    terms = (
        held.groupBy("term")
        .agg(F.sum("weight").alias("seen"), surplus.alias("surplus"))
        .join(frequencies, "term")
    )
    terms = terms.selectExpr("term", "seen", "docs - surplus AS term_docs").filter(
        rule.can_disclose(F.col("seen"))
    )
    sightings = held.join(terms.hint("rebalance"), "term").join(sizes, "key")
    sightings = sightings.filter(rule.can_disclose(F.least("seen", "largest")))
    sightings = scratch.table(
        sightings.select("key", "weight", "entities", "term", "term_docs")
    )
    reaches = _compute_disclosure_scores(
        sightings, mentions.join(sizes.drop("largest"), "key"), rule, scratch
    )
    return reaches.filter("term_docs <= reach").select("term").distinct()


@dataclass(frozen=True)
class DisclosureThreshold:
    """The right-hand side of the module's inequality."""

    total: float
    disclosure: float
    min_support: int

    def reach(self, both: Column, entity_docs: Column) -> Column:
        """The most documents that a term may be in and still disclose the entity; null without enough support."""
        rarity = self.total / entity_docs.cast("double")
        return F.when(
            both >= self.min_support,
            (both.cast("double") - DISCOUNT) * rarity ** (1 - self.disclosure),
        )

    def can_disclose(self, most_together: Column) -> Column:
        """Whether the column ``term_docs`` allows it in the best case: an entity never seen without the term."""
        return F.col("term_docs") <= self.reach(most_together, most_together)


def _explode_terms_and_stems(text: str) -> Column:
    distinct = F.array_distinct(extract_terms(text))
    return F.explode(
        bind(distinct, lambda terms: F.array_union(terms, F.transform(terms, stem)))
    ).alias("term")


def _with_similarity_weights(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add a ``weight``: one over the number of texts that share much of the text's wording, itself included.

    A page that is mirrored with small changes would otherwise tie each of its rare words to the address on it.
    """

    def passages(terms: Column) -> Column:
        firsts = F.slice(
            terms, 1, F.greatest(F.size(terms) - PASSAGE_TERMS + 1, F.lit(0))
        )
        hashes = F.transform(
            firsts,
            lambda _, place: F.xxhash64(F.slice(terms, place + 1, PASSAGE_TERMS)),
        )
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SAMPLED_PASSAGES)

    sampled = scratch.table(
        texts.select(
            "key", F.explode(bind(extract_terms("text"), passages)).alias("passage")
        )
    )
    holders = sampled.groupBy("passage").count().filter("count > 1")
    crowd = F.get(F.sort_array(F.collect_list("count"), asc=False), SHARED_PASSAGES - 1)
    crowds = (
        sampled.join(holders.hint("rebalance"), "passage")
        .groupBy("key")
        .agg(crowd.alias("crowd"))
    )
    weight = F.ceil(1 / F.coalesce("crowd", F.lit(1)), WEIGHT_DECIMALS).cast(
        DecimalType(16, WEIGHT_DECIMALS)
    )
    return scratch.table(
        texts.join(crowds, "key", "left").withColumn("weight", weight), replacing=texts
    )


def _compute_disclosure_scores(
    sightings: DataFrame,
    mentions: DataFrame,
    rule: DisclosureThreshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Rows (term, term_docs, reach); a term's greatest reach is that for the entity that it tells most about.

    Only an ordinary text pairs its terms with its entities. In directories, all terms that are in the same ones
    form a class, and so do the entities, so that a list of any length is a single pair of classes.
    """
    in_directory = F.col("entities") > DIRECTORY_ENTITIES

    def classed(rows: DataFrame, item: str) -> DataFrame:
        classes = (
            rows.filter(in_directory)
            .groupBy(item)
            .agg(F.bit_xor(F.xxhash64("key")).alias(f"{item}_class"))
        )
        return scratch.table(rows.join(classes.hint("rebalance"), item, "left"))

    sightings = classed(sightings, "term")
    mentions = classed(mentions, "entity")
    classes = ["term_class", "entity_class"]
    paired = sightings.filter(~in_directory).join(mentions.filter(~in_directory), "key")
    direct = paired.groupBy("term", "entity", "term_docs", "entity_docs", *classes).agg(
        F.sum("weight").alias("both")
    )
    direct = scratch.table(direct.drop("entity"))

    # Directories that overlap at random have many classes, so the pairs of each are salted over many tasks.
    salts = F.ceil(F.sqrt("entities"))
    term_side = sightings.filter(in_directory).withColumn(
        "salt", F.pmod("term_class", salts)
    )
    entity_side = mentions.filter(in_directory).groupBy(
        "key", "entities", "entity_class"
    )
    entity_side = entity_side.agg(F.min("entity_docs").alias("rarest"))
    entity_side = entity_side.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salts - 1))
    )
    term_side = repartition_full_width(
        term_side.select("key", "salt", "weight", "term_class").distinct(),
        "key",
        "salt",
    )
    listed = term_side.join(entity_side, ["key", "salt"]).groupBy(*classes)
    listed = scratch.table(
        listed.agg(F.sum("weight").alias("listed"), F.min("rarest").alias("rarest"))
    )

    both = F.col("both")
    entity_docs = F.col("entity_docs")
    in_lists = F.col("listed")
    per_class = listed.groupBy("term_class").agg(
        F.max(rule.reach(in_lists, F.col("rarest"))).alias("reach")
    )
    evidence = [
        direct.withColumn("reach", rule.reach(both, entity_docs)),
        direct.join(listed, classes).withColumn(
            "reach", rule.reach(both + in_lists, entity_docs)
        ),
        sightings.join(per_class.hint("rebalance"), "term_class"),
    ]
    return reduce(
        DataFrame.union,
        (rows.select("term", "term_docs", "reach") for rows in evidence),
    )
