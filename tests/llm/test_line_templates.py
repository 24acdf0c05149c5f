"""Test line template mining on injected boilerplate and against a brute-force reference. All lines are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from fitloom.llm.line_templates import RecurringLines, TemplateTree
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def _make_page(doc_id: int) -> tuple[list[str], list[str]]:
    """Return the content lines to keep and the boilerplate lines to remove for one page."""
    name, section, *other_words = generate_text(doc_id, 8).split()
    content = [
        generate_text(doc_id + 500, 11),
        "",
        f"Posted by {' '.join(other_words)}",
        f"{doc_id} 17 3.5",
        " ",
    ]
    boilerplate = [
        f"Posted by {name} in the {section} section of this site",
        f"Page {doc_id} of the archive, mail {name}@example.org",
        "Accept  all\tcookies\r" if doc_id % 2 else "Accept all cookies",
    ]
    return content + ["Seen in four documents only"] * 3 * (doc_id < 4), boilerplate


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_removes_templates_with_variable_fields_and_keeps_other_lines(
    request, session, capsys
):
    pages = [_make_page(doc_id) for doc_id in range(40)]
    texts = [
        "\n".join([boilerplate[0], *content, *boilerplate[1:]])
        for content, boilerplate in pages
    ]
    docs = documents(request.getfixturevalue(session), texts)
    recurring = RecurringLines.find(docs)

    assert {row[1:] for row in recurring.templates().collect()} == {
        ("Posted by <*> in the <*> section of this site", 40, 0),
        ("Page <*> of the archive, mail <*>", 40, 0),
        ("Accept all cookies", 40, 0),
    }
    expected = [("\n".join(content), len(content) + 3, 3) for content, _ in pages]
    for keep_first, expected_first in ((False, expected[0]), (True, (texts[0], 11, 0))):
        cleaned = (
            recurring.remove(docs, keep_first)
            .orderBy("doc_id")
            .select("text", "n_lines", "n_removed")
        )
        assert cleaned.collect() == [expected_first, *expected[1:]]
    assert_no_python_udfs(cleaned, capsys)


def test_full_similarity_removes_only_exact_duplicate_lines(spark):
    rng = np.random.default_rng(0)
    pages = [
        [" ".join(rng.choice(list("abc"), rng.integers(1, 6))) for _ in range(8)]
        for _ in range(60)
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(pages):
        for line in lines:
            doc_ids_by_line[line].add(doc_id)
    expected = [
        "\n".join(
            line
            for line in lines
            if len(doc_ids_by_line[line]) < 3 or min(doc_ids_by_line[line]) == doc_id
        )
        for doc_id, lines in enumerate(pages)
    ]
    docs = documents(spark, list(map("\n".join, pages)))
    cleaned = RecurringLines.find(
        docs, TemplateTree(similarity=1.0, min_documents=3)
    ).remove(docs)
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == expected


def test_finds_multiple_templates_in_one_leaf(spark):
    phrases = [generate_text(seed, 7) for seed in range(30)]
    lines = [
        f"Note that {phrases[i % 30]} {generate_text(i + 100, 1)}" for i in range(180)
    ]
    templates = RecurringLines.find(documents(spark, lines)).templates().collect()
    assert {(row.template, row.documents) for row in templates} == {
        (f"Note that {text} <*>", 6) for text in phrases
    }


def test_earlier_dissimilar_line_does_not_prevent_template_detection(spark):
    distractors = ["Posted by staff in the hope you enjoy this site"] * 2
    docs = documents(
        spark, [_make_page(doc_id)[1][0] for doc_id in range(1000)] + distractors
    )
    cleaned = RecurringLines.find(docs).remove(docs).orderBy("doc_id").collect()
    assert sum(row.n_removed for row in cleaned) == 999
    assert [row.text for row in cleaned if row.text] == [
        _make_page(0)[1][0],
        *distractors,
    ]


@pytest.mark.parametrize(
    ("session", "similarity"), [("spark", 0.7), ("spark_at_scale", 0.7), ("spark", 0.2)]
)
def test_large_leaf_clustering_matches_pairwise_comparison(
    request, session, similarity
):
    rng = np.random.default_rng(0)
    phrases = rng.choice(list("abcde"), (12, 8))
    variants = np.where(
        rng.random((10, 12, 8)) < 0.25,
        rng.choice(list("abcdefgh"), (10, 12, 8)),
        phrases,
    )
    distractors = rng.choice(list("abcde"), (20, 8))
    lines = [
        f"Note that {' '.join(words)}"
        for words in (*variants.reshape(-1, 8), *distractors, *distractors)
    ]
    docs = documents(request.getfixturevalue(session), lines)
    patterns = (
        RecurringLines.find(docs, TemplateTree(similarity=similarity))
        .members.orderBy("rank")
        .collect()
    )

    expected = defaultdict(list)
    actual = defaultdict(list)
    for pattern in patterns:
        similar_leaders = (
            leader
            for leader in expected
            if np.mean(np.array(leader) == pattern.tokens) >= similarity
        )
        expected[next(similar_leaders, tuple(pattern.tokens))].append(pattern.tokens)
        actual[pattern.template_id].append(pattern.tokens)
    assert len(patterns) == len(set(lines))
    assert len(actual) == len(expected)
    assert list(actual.values()) == list(expected.values())


def test_single_constant_token_forms_template(spark):
    timestamps = [
        f"{np.datetime64('2024-05-01') + day} {day % 24:02}:{day % 60:02}"
        for day in range(1000)
    ]
    docs = documents(
        spark, [f"Updated {timestamp}\n{timestamp}" for timestamp in timestamps]
    )
    recurring = RecurringLines.find(docs)
    cleaned = recurring.remove(docs).orderBy("doc_id").collect()
    assert sum(row.n_removed for row in cleaned) == 999
    assert [row.text for row in cleaned[1:]] == timestamps[1:]
    assert [row[1:] for row in recurring.templates().collect()] == [
        ("Updated <*> <*>", 1000, 0)
    ]


def test_lines_matching_only_on_variable_fields_form_no_template(spark):
    names = "apples pears plums figs dates limes".split()
    unrelated_lines = [f"{i} 17 3.5 {name}" for i, name in enumerate(names)]
    docs = documents(spark, [f"{line}\nSold {line}" for line in unrelated_lines])
    cleaned = RecurringLines.find(docs).remove(docs, keep_first=False)
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == unrelated_lines


@pytest.mark.parametrize("condition", ["true", "false"])
def test_edge_case_rows_and_empty_input_are_unchanged(spark, condition):
    docs = make_edge_case_documents(spark).filter(condition)
    cleaned = RecurringLines.find(docs, TemplateTree(min_documents=2)).remove(
        docs, keep_first=False
    )
    assert Counter(
        cleaned.filter("n_removed = 0").select(docs.columns).collect()
    ) == Counter(docs.collect())


def test_rows_with_duplicate_or_null_ids_are_cleaned_independently(spark):
    texts = ["menu\nalpha", "beta\nmenu", "gamma\nmenu\nmenu", "menu"]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, None, None]))
    cleaned = RecurringLines.find(docs, TemplateTree(min_documents=4)).remove(
        docs, keep_first=False
    )
    assert sorted(row.text for row in cleaned.collect()) == [
        "",
        "alpha",
        "beta",
        "gamma",
    ]
    assert_extra_columns_preserved(cleaned)
