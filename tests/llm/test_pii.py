"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partdemand.llm import pii
from partdemand.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from partdemand.llm.pii import Policy, disclosing_terms, sanitize
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    generate_text,
    with_edge_case_rows,
    word,
)

TEXT_FRAGMENTS = [
    *"@@..--+ _(a é0159",
    "4111 1111 ",
    "1111 1111",
    "255",
    "256",
    "1.2.",
    "a@b.c",
    "+49 30",
]
PII_TEXTS = [
    "😀 ann@mail.example.org, a@b.c_d@e.f @x.y@z.w",
    "10.0.0.255 10.0.0.256 1.2.3.4.5 999.1.2.3.4 0001.2.3.4",
    "4111-1111-1111-1111, 4111 1111 1111 1112, 4111111111111111 2024",
    "+1 (202) 555-0100, +1 234, +1234567890123456, +10.20.30.40",
]


def make_corpus() -> list[tuple]:
    """Build a corpus where Ann's street and postal code occur only with her email. Other codes share the prefix."""
    ann_texts = [
        f"Ask ann@a.example in Quillway, 90210 today {generate_text(i, 3, 9)}"
        for i in range(4)
    ]
    background_texts = [
        f"Ask in 902{i % 9}9 today {generate_text(i, 30, 9)}" for i in range(200)
    ]
    duplicate_texts = ["Ask bob@b.example about Zanthor"] * 9
    return list(enumerate([*ann_texts, *background_texts, *duplicate_texts]))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_patterns(text):
    actual = list(find_identifiers(text))
    assert actual == brute_force.find_pii_spans(text)
    assert not actual or re.search(PREFILTER_PATTERN, text)


def test_adversarial_inputs_are_scanned_in_linear_time():
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6 + ".1.1.1",
        "@a." * 10**5,
        "+1" + " " * 10**6,
    ):
        assert all(kind == "email" for kind, _, _ in find_identifiers(text))


def test_redacts_identifiers_and_leaves_other_texts_unchanged(spark):
    rows = with_edge_case_rows(
        [*PII_TEXTS, generate_text(1, 300_000) + " end@a.example"]
    )
    actual = sanitize(documents(spark, rows)).collect()
    assert to_multiset(
        (row.doc_id, [span[:3] for span in row.spans], row.result) for row in actual
    ) == to_multiset(
        (doc_id, brute_force.find_pii_spans(text), "mine") for doc_id, text in rows
    )
    assert all(row.sanitized_text == row.text for row in actual if not row.spans)
    assert "[PHONE], +1 234, +1234567890123456, [PHONE]" in {
        row.sanitized_text for row in actual
    }


def test_disclosing_terms_are_generalised_or_removed(spark):
    actual = sorted(sanitize(documents(spark, make_corpus())).collect())
    assert (
        actual[0].sanitized_text
        == f"Ask [EMAIL] in [REDACTED], 902* today {generate_text(0, 3, 9)}"
    )
    assert [span[:3] for span in actual[0].spans] == [
        ("email", 4, 17),
        ("generalised", 31, 36),
        ("removed", 21, 29),
    ]
    assert all(row.sanitized_text == row.text for row in actual[4:204])
    assert actual[-1].sanitized_text == "Ask [EMAIL] about Zanthor"


def test_disclosure_is_pointwise_mutual_information(spark):
    texts = [f"Vexitis needs Morbex {i}" for i in range(6)] + ["vexitis", "vexitis"]
    texts += ["morbex!"] * 2 + ["needs"] * 118
    policy = Policy(max_disclosure=0.8, protected_terms=frozenset({"Vexitis"}))
    actual = disclosing_terms(documents(spark, enumerate(texts)), policy).collect()
    expected_pmi = pytest.approx(math.log2((6 / 8) / (8 / 128)))
    assert {row.term: (row.bits, row.entity_bits) for row in actual} == {
        "morbex": (expected_pmi, 4),
        "mor*": (expected_pmi, 4),
    }


@pytest.mark.parametrize(
    ("everywhere", "expected"), [(False, "Morbex!"), (True, "[REDACTED]!")]
)
def test_text_without_entities_is_redacted_only_when_everywhere_is_set(
    spark, everywhere, expected
):
    texts = [
        "Morbex!",
        *(f"Vexitis needs Morbex {i}" for i in range(6)),
        *["needs"] * 100,
    ]
    policy = Policy(protected_terms=frozenset({"vexitis"}), everywhere=everywhere)
    actual = sorted(sanitize(documents(spark, enumerate(texts)), policy).collect())
    assert [row.sanitized_text for row in actual[:2]] == [
        expected,
        "[PROTECTED] needs [REDACTED] 0",
    ]


def test_redacts_disclosing_terms_regardless_of_distance_from_entity(spark):
    pii_texts = [
        f"Quillway {generate_text(i, 400, 9)} Zanthor<ann@a.example>" for i in range(4)
    ]
    background_texts = [generate_text(i, 30, 9) for i in range(200)]
    actual = sorted(
        sanitize(documents(spark, enumerate(pii_texts + background_texts))).collect()
    )
    assert [row.sanitized_text for row in actual] == [
        *(
            f"[REDACTED] {generate_text(i, 400, 9)} [REDACTED]<[EMAIL]>"
            for i in range(4)
        ),
        *background_texts,
    ]


@pytest.mark.parametrize("size", [900, 1100, 100_000])
def test_redaction_requires_two_co_occurrences_at_any_corpus_size(
    spark, side_by_side, size
):
    expected = {
        "Please send the invoice tomorrow to ann@a.example": (
            "Please send the invoice tomorrow to [EMAIL]"
        ),
        "Ask Zanthor bob@b.example": "Ask [REDACTED] [EMAIL]",
        "Zanthor bob@b.example today": "[REDACTED] [EMAIL] today",
    }

    def check(size):
        texts = [*expected, *["Ask today"] * (size - len(expected))]
        changed_df = sanitize(documents(spark, enumerate(texts))).filter(
            "text <> sanitized_text"
        )
        assert dict(changed_df.select("text", "sanitized_text").collect()) == expected

    side_by_side(check)


def test_spans_match_brute_force_pair_counting(spark):
    rng = random.Random(0)
    people = [(f"{word(100 + i)}son", f"p{i}@a.example") for i in range(90)]

    def make_page(n_people: int) -> str:
        mentions = (
            field for person in rng.sample(people, n_people) for field in person
        )
        return " ".join(
            [
                generate_text(rng.random(), 5, 300),
                *(x for x in mentions if rng.random() < 0.8),
            ]
        )

    texts = [
        make_page(n_people)
        for n_people in [60, 50, 40, 40, *[1, 2, 3] * 20, *[0] * 500]
    ]
    texts += [
        *texts[:30:3],
        *(f"{generate_text(i, 9, 4000)} footer@a.example" for i in range(300)),
    ]
    actual = sorted(sanitize(documents(spark, enumerate(texts))).collect())
    expected = brute_force.expected_sanitised_spans(texts)
    assert [[span[:3] for span in row.spans] for row in actual] == expected
    assert sum(span[0] != "email" for spans in expected for span in spans) > 100
    assert all(len(spans) == 1 for spans in expected[-300:])


def test_pair_count_is_linear_in_contact_list_length(spark, monkeypatch):
    pair_counts = []
    original_co_occurrences = pii._co_occurrences

    def spy_co_occurrences(*args):
        pairs_df = original_co_occurrences(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(pii, "_co_occurrences", spy_co_occurrences)
    contacts = [f"{word(i)}son p{i}@a.example" for i in range(2000)]
    texts = [" ".join(contacts), ", ".join(contacts), *contacts]
    actual = sanitize(documents(spark, enumerate(texts))).filter("doc_id = 0").first()
    assert "son" not in actual.sanitized_text and pair_counts[0] < 4 * len(contacts)
