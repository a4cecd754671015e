"""Tests for license detection."""

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_sentence,
    collect_column_values,
)
from tillroll.llm.license_templates import Template, default_templates
from tillroll.llm.licenses import WINDOW, align, find_license_matches, winnow

TEMPLATES = default_templates()
MIT = TEMPLATES[0].text.split()
SHORT_WORD_LISTS = st.lists(st.integers(0, 3), max_size=14)


def scan(spark, texts, **options):
    return collect_column_values(
        documents(spark, texts), find_license_matches(**options)
    )


@given(st.lists(st.integers(0, 9), min_size=WINDOW, max_size=40))
def test_fingerprints_include_minimum_hash_of_every_window(hashes):
    positions = winnow(hashes)
    for start in range(len(hashes) - WINDOW + 1):
        window_fingerprints = [
            hashes[i] for i in positions if start <= i < start + WINDOW
        ]
        assert min(hashes[start : start + WINDOW]) in window_fingerprints


@given(SHORT_WORD_LISTS, SHORT_WORD_LISTS, st.integers(-4, 8), st.integers(0, 15))
def test_alignment_score_matches_banded_smith_waterman(template, words, diagonal, band):
    scores = {}
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            if abs(j - i - diagonal) <= band:
                match_score = scores.get((i - 1, j - 1), 0) + (
                    2 if word == template_word else -1
                )
                gap_score = (
                    max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
                )
                scores[i, j] = max(0, match_score, gap_score)
    assert align(template, words, diagonal, band).score == max(
        scores.values(), default=0
    )


def test_each_template_matches_only_itself(spark):
    texts = [
        f"🙂 {generate_sentence(i)}.\n{t.text}\n{generate_sentence(-i)}"
        for i, t in enumerate(TEMPLATES)
    ]
    for template, text, (match,) in zip(TEMPLATES, texts, scan(spark, texts)):
        assert (match.license, match.kind, match.coverage) == (*template[:2], 1)
        assert text[match.start : match.end] == template.text.strip("\n ./")


def test_reports_partial_coverage_for_edited_license_in_comment(spark):
    edited_words = [*MIT[:40], *generate_words(1, 9), *MIT[40:90], *MIT[110:]]
    text = "".join(f"# {word.upper()}\n" for word in edited_words)
    (match,), fragment_matches = scan(spark, [text, " ".join(MIT[:40])])
    word_count = len(MIT) + sum(word.count("/") for word in MIT)
    assert (match.license, match.coverage) == ("MIT", (word_count - 20) / word_count)
    assert (match.start, match.end) == (2, len(text) - 2)
    assert fragment_matches == []


def test_notice_with_different_name_or_version_does_not_match(spark):
    texts = [
        "Released under the Tulip License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    assert scan(spark, texts) == [[], []]


def test_finds_all_notices_at_end_of_long_text(spark):
    notices = "All rights reserved. " * 3 + "Distributed under CC BY-NC-SA 4.0"
    (matches,) = scan(spark, [f"{generate_sentence(1, 400_000)} {notices}"])
    assert [match.license for match in matches] == ["All-Rights-Reserved"] * 3 + [
        "CC-BY-NC-SA-4.0"
    ]


def test_breaks_ties_between_custom_templates_by_list_order(spark):
    terms = generate_sentence(5, 30)
    texts = {"b": terms, "a": terms, "empty": "", "null": None}
    templates = [Template(name, "text", text) for name, text in texts.items()]
    ((match,),) = scan(spark, [terms], templates=templates)
    assert match.license == "b"


def test_edge_case_texts_and_empty_inputs_return_no_matches(spark):
    assert scan(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    assert scan(spark, []) == []
    assert scan(spark, ["All rights reserved"], templates=[]) == [[]]
