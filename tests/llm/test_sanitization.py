"""All names, addresses, keys and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re

import pytest

from refrainery.llm import disclosure, queries
from refrainery.llm.sanitization import sanitize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    create_docs_df,
    replace_random_words,
    make_doc_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, read_table_rows, write_tables

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD_NUMBER = "4111 1111 1111 1111"


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def brute_force_pii_summary(text):
    spans_per_type = [
        [
            f"{pii_type}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(pii_type, m[0])
        ]
        for pii_type, pattern in REFERENCE_PATTERNS.items()
    ]
    serialized_spans = ",".join(span for spans in spans_per_type for span in spans)
    return (
        *map(len, spans_per_type),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def sanitize_texts(spark, texts, **options):
    result_df = sanitize(create_docs_df(spark, make_doc_rows(texts)), **options)
    return [row.clean_text for row in result_df.orderBy("doc_id").collect()]


def test_pii_detection_matches_reference_patterns(spark, tmp_path, small_dir):
    rng = random.Random(3)
    fragments = [
        *"@..--  +()_a😀é\n",
        "1",
        "25",
        "256",
        "0007",
        "a@b.c",
        "1.2.3.4",
        "+1 555 0100",
        CARD_NUMBER,
        "9" * 12,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(2000)),
    ]
    rows = make_doc_rows(
        [
            *texts,
            "a@b.c_d@e.f",
            *(row[1] for row in read_table_rows(small_dir, "documents")),
        ]
    )
    rows += [rows[20], (None, CARD_NUMBER)]
    result_df = queries.personal_data(spark, write_tables(tmp_path, documents=rows))
    assert_rows(
        result_df.drop("spans"),
        [(doc_id, *brute_force_pii_summary(text)) for doc_id, text in rows],
    )
    for row in result_df.collect():
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PATTERNS
        ]
        assert row.spans.startswith(",".join(pattern_spans)) and len(
            pattern_spans
        ) == sum(row[1:5])
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_quasi_identifiers_are_generalised_or_removed(spark):
    background_texts = [
        f"the quiet note number {number} is on the table" for number in range(200)
    ]
    pii_texts = [
        f"The {ordinal} Quillon Zyx is Ann@x.test"
        for ordinal in ("first", "second", "third")
    ]
    duplicate_texts = ["the lone Xanadu is bob@x.test"] * 5
    result = sanitize_texts(
        spark, [*background_texts, *pii_texts, *duplicate_texts], min_support=3
    )
    assert result[:200] == background_texts
    assert result[200:203] == [
        f"The {ordinal} Qu…  is [EMAIL]" for ordinal in ("first", "second", "third")
    ]
    assert set(result[203:]) == {"the lone Xanadu is [EMAIL]"}


@pytest.mark.parametrize(
    "directory_entities", [0, 2, 16], ids=["all directories", "some", "none"]
)
def test_risky_terms_match_brute_force(spark, monkeypatch, directory_entities):
    monkeypatch.setattr(disclosure, "DIRECTORY_ENTITIES", directory_entities)
    rng = random.Random(5)
    doc_entities = [
        rng.sample(range(60), rng.choice([1, 1, 2, 5])) for _ in range(100)
    ] + [[]] * 300
    texts = [
        [f"w{int(rng.paretovariate(0.5)) % 10**6}" for _ in range(20)]
        for _ in doc_entities
    ]
    for words, entities in zip(texts, doc_entities):
        words += [f"w{n}x" for n in entities if rng.random() < 0.7] + [
            f"w{rng.randrange(400)}x"
        ]

    def discloses_entity(word, entity):
        entity_lists = [
            entities for words, entities in zip(texts, doc_entities) if word in words
        ]
        cooccurrences = sum(entity in entities for entities in entity_lists)
        information_content = math.log(
            len(texts) / sum(entity in entities for entities in doc_entities)
        )
        return (
            cooccurrences >= 2
            and information_content
            + math.log((cooccurrences - 0.5) / len(entity_lists))
            >= 0.9 * information_content
        )

    risky_terms = {
        word
        for words, entities in zip(texts, doc_entities)
        for word in words
        if any(discloses_entity(word, n) for n in entities)
    }
    rows = make_doc_rows(
        [*words, *(f"+1-555-000-{n:04}," for n in entities)]
        for words, entities in zip(texts, doc_entities)
    )
    for row in sanitize(create_docs_df(spark, rows + rows[:5])).collect():
        detected_terms = [
            row.text[span.start : span.end]
            for span in row.spans
            if span.kind != "phone"
        ]
        assert detected_terms == [
            word for word in texts[row.doc_id] if word in risky_terms
        ]
    assert 10 < len(risky_terms) < 60


def test_redacts_risky_name_even_without_direct_identifier(spark):
    pii_texts = [
        f"note {number}: Quillon Zyx writes from ann@x.test" for number in range(20)
    ]
    background_texts = [
        f"note {number}: the quiet man writes from home" for number in range(200)
    ]
    result = sanitize_texts(
        spark, [*pii_texts, "note: Quillon Zyx was there", *background_texts]
    )
    assert result[:20] == [
        f"note {number}: Qu…  writes from [EMAIL]" for number in range(20)
    ]
    assert result[20:] == ["note: Qu…  was there", *background_texts]


def test_single_cooccurrence_is_not_risky_despite_near_duplicates(spark):
    page = generate_words(1, 200)
    near_duplicates = [
        " ".join([*replace_random_words(page, seed % 8, seed), "ann@x.test"])
        for seed in range(100)
    ]
    texts = [
        *near_duplicates,
        "a lone Xanadu bob@x.test",
        *(" ".join(generate_words(seed, 100)) for seed in range(2, 300)),
    ]
    assert sanitize_texts(spark, texts) == [
        re.sub(r"\S+@x.test", "[EMAIL]", text) for text in texts
    ]


def test_redacts_secret_keys_and_preserves_ordinary_words(spark, sample_dir):
    keys = [
        "9f86d081884c7d659a2feaa0c55ad015",
        "QXJZKWVBGYPFMQZXJKVW",
        "Zx81KqT4vBn7Lw20",
    ]
    texts = [
        *(f"secret={key};" for key in keys),
        *(row[1] for row in read_table_rows(sample_dir, "documents")),
    ]
    rows = (
        sanitize(create_docs_df(spark, make_doc_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.clean_text for row in rows[:3]] == ["secret=;"] * 3
    assert not any(re.search("[0-9a-f]{40}", row.clean_text) for row in rows)
    redacted_terms = [
        row.text[span.start : span.end] for row in rows[3:] for span in row.spans
    ]
    num_words = sum(len(row.text.split()) for row in rows if row.spans)
    assert sum(map(str.isalpha, redacted_terms)) <= 0.002 * num_words


@pytest.mark.parametrize("pages", [1, 3])
def test_join_output_scales_linearly_with_contact_directory_size(
    spark, monkeypatch, pages
):
    dataframe_cls = type(spark.range(0))
    join_row_counts = []
    original_join = dataframe_cls.join

    def join_spy(*args):
        join_row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    def count_joined_rows(num_entries):
        join_row_counts.clear()
        entries = [f"Name{n} user{n}@x.test" for n in range(num_entries)]
        directories = [
            " ".join(random.Random(page).sample(entries, num_entries))
            for page in range(pages)
        ]
        assert not re.search(
            "Name|user",
            "".join(
                sanitize_texts(
                    spark, [*directories, *entries, *["filler"] * num_entries]
                )
            ),
        )
        return sum(join_row_counts)

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    assert count_joined_rows(600) <= 2.1 * count_joined_rows(300)


def test_preserves_term_used_in_enough_unrelated_documents(spark):
    pii_texts = [f"{prefix} Zyx 10.0.0.1" for prefix in "abc"]
    background_texts = ["Zyx again"] * 3 + ["filler"] * 94
    assert (
        sanitize_texts(spark, pii_texts + background_texts, min_support=3)
        == [f"{prefix} Zyx [IP]" for prefix in "abc"] + background_texts
    )


def test_handles_overlapping_spans_edge_cases_and_long_texts(spark):
    many_ips = " or ".join(f"10.0.{n // 256}.{n % 256}" for n in range(5000))
    cases = {
        "\ufeff😀 1.2.3.4@x.test, +44 20 7946 0000.": "\ufeff😀 [EMAIL], [PHONE].",
        f"é{CARD_NUMBER}\ufeffé": "é[CARD]\ufeffé",
        f"{'7' * 300_000} {'a' * 300_000} me@{'b.' * 50_000}test": f"{'7' * 300_000} {'a' * 300_000} [EMAIL]",
        many_ips: " or ".join(["[IP]"] * 5000),
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert sanitize_texts(spark, list(cases)) == list(cases.values())


def test_preserves_other_columns_and_handles_empty_input(spark):
    assert_other_columns_preserved(
        sanitize(with_conflicting_columns(create_docs_df(spark, [(1, CARD_NUMBER)]))),
        replaced=["spans"],
    )
    assert sanitize(create_docs_df(spark, [])).collect() == []
