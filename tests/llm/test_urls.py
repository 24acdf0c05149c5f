"""Test URL parsing, rule precedence, and the classifier on held-out URLs. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fitloom.llm.jobs import URL_RULES
from fitloom.llm.urls import ALLOW, BLOCK, UrlClassifier, UrlRule, classify_urls
from fitloom.workspace import create_small_dataframe
from tests.llm.corpora import assert_no_python_udfs, generate_text
from tests.support import fetch

SCHEMA = "url string, blocked boolean"


def _make_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    """Generate URLs labelled as blocked for "casino" in the host or "crack" in the path, but not the reverse."""
    rows = []
    for seed in seeds:
        (name, page), rng = generate_text(seed, 2).split(), np.random.default_rng(seed)
        host_term, path_term = rng.choice(["casino", "crack", "", "", ""], 2)
        rows.append(
            (
                f"https://{name}{host_term}.example/{path_term}{page}",
                host_term == "casino" or path_term == "crack",
            )
        )
    return rows


@pytest.fixture(scope="module")
def classifier(spark) -> UrlClassifier:
    return UrlClassifier.fit(
        create_small_dataframe(
            spark, [*_make_labelled_urls(range(300)), (None, True), ("x", None)], SCHEMA
        ),
        4096,
    )


def test_classifier_distinguishes_host_from_path_on_held_out_urls(
    spark, classifier, capsys
):
    classified_df = classify_urls(
        create_small_dataframe(
            spark, _make_labelled_urls(range(1000, 1400)), SCHEMA
        ).repartition(2),
        classifier,
    )
    result = fetch(classified_df)
    assert ((result.verdict == BLOCK) == result.blocked).mean() >= 0.98
    assert_no_python_udfs(classified_df, capsys)


def test_url_parsing_and_rule_matching(spark, classifier):
    cases = {
        "https://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://example.net?next=/en/": ("example.net", "", None, ALLOW),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "http://casino.org/fr/a://b": ("casino.org", "/fr/a://b", "org/fr/", ALLOW),
        "http://ÉCasino.example/a\nb": ("Écasino.example", "/a\nb", None, BLOCK),
        "http://a.example/"
        + "long/" * 40_000: ("a.example", "/" + "long/" * 40_000, None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = create_small_dataframe(
        spark, zip([*cases, *cases]), "url string"
    ).withColumns({"host": lit(1), "margin": lit(2)})
    rows = (
        classify_urls(pages, classifier, URL_RULES)
        .select("host", "path", "rule", "verdict", "margin")
        .collect()
    )
    assert list(map(tuple, rows)) == [(*expected, 2) for expected in cases.values()] * 2


def test_block_rule_takes_precedence_over_equal_length_allow_rule(spark, classifier):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/xy")]
    assert (
        classify_urls(spark.sql("select 'http://a.org/xy' as url"), classifier, rules)
        .first()
        .verdict
        == BLOCK
    )


def test_handles_empty_input(spark):
    empty_model = UrlClassifier.fit(create_small_dataframe(spark, [], SCHEMA), 16)
    assert classify_urls(
        spark.sql("select 'http://a.org/' as url"), empty_model
    ).first()[-2:] == (0.5, ALLOW)
    assert (
        classify_urls(
            create_small_dataframe(spark, [], SCHEMA), empty_model, URL_RULES
        ).collect()
        == []
    )
