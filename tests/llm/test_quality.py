"""Test quality metrics against a Python reference, and the filter cascade's rule ordering and short-circuiting."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import Row
from pyspark.sql.functions import col, lit

from fitloom.llm.quality import (
    SYMBOL_PATTERN,
    Cascade,
    Measures,
    FilterStage,
    order_rules,
    standard_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
    generate_text,
    extract_words,
)


def _reference_metrics(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(SYMBOL_PATTERN, text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = np.random.default_rng(0)
    parts = ["a ", "b ", "ab ", "c\n", "\n", "#| ", "é\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        *("".join(rng.choice(parts, n)) for n in range(150)),
    ]
    metrics = documents(spark, texts).select(*Measures.of(col("text"))).collect()
    assert list(map(tuple, metrics)) == list(map(_reference_metrics, texts))


def test_each_standard_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text(1, 120)
    texts = {
        None: clean_text,
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "odd_word_length": "\n".join(
            generate_text(seed, 4).replace(" ", "") for seed in range(60)
        ),
        "many_symbols": clean_text.replace(" ", " | "),
        "repeated_lines": clean_text.replace(" ", "\nmenu\n").replace(
            "\nmenu\nb", "\nmenu\nmenu\nmenu\nmenu\nb"
        ),
        "mostly_capitals": clean_text.upper(),
        "few_letters": " ".join(map(str, range(1000, 1100))),
        "broken_encoding": clean_text.replace("ñ", "\ufffd"),
        "filler_text": f"{clean_text} Lorem Ipsum",
    }
    cascade = Cascade(order_rules(standard_rules(col("text")), []))
    assert [
        row[0]
        for row in documents(spark, [*texts.values()])
        .select(cascade.rejected_by)
        .collect()
    ] == list(texts)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    def make_trial(rejection_mask: str, count: int) -> Row:
        costs = [count * cost for cost in (50, 12, 10, 20)]
        return Row(
            rejections=[flag == "x" for flag in rejection_mask],
            documents=count,
            nanoseconds=costs,
        )

    trials = [
        make_trial("xxx.", 30),
        make_trial("x...", 20),
        make_trial("...x", 10),
        make_trial("....", 40),
    ]
    stages = order_rules(dict.fromkeys(["dear", "echo", "cheap", "rare"]), trials)
    assert [(stage.name, stage.selectivity) for stage in stages] == [
        ("cheap", 0.3),
        ("rare", 0.1),
        ("dear", 0.5),
        ("echo", 0.3),
    ]


def test_calibration_measures_real_costs_and_selectivities(spark):
    docs = documents(
        spark, [generate_text(seed, 2000) for seed in range(60)]
    ).repartition(2)
    rules = {
        "dear": Measures.of(col("text")).n_repeat_words >= 0,
        "cheap": col("doc_id") % 2 == 0,
    }
    cheap_stage, expensive_stage = Cascade.calibrate(docs, rules).stages
    assert (cheap_stage.name, cheap_stage.selectivity, expensive_stage.selectivity) == (
        "cheap",
        0.5,
        1.0,
    )


def test_later_rules_are_not_evaluated_for_rejected_rows(spark):
    guard = col("id") == 0
    division = 1 / col("id") > 0.6
    result_df = Cascade(
        [FilterStage("zero", guard, 1, 1), FilterStage("small", division, 1, 1)]
    ).judge(spark.range(3))
    assert [row.kept for row in result_df.collect()] == [False, False, True]


def test_handles_edge_case_rows_and_empty_input(spark, capsys):
    docs = make_edge_case_documents(spark)
    rules = standard_rules(col("text")) | {"unknown": lit(None).cast("boolean")}
    result_df = Cascade.calibrate(docs, rules).judge(docs)
    assert [row.kept for row in result_df.collect()] == [
        row.text == EDGE_CASE_TEXTS[-1] for row in docs.collect()
    ]
    assert_extra_columns_preserved(result_df)
    assert_no_python_udfs(result_df, capsys)
    assert [
        stage.name for stage in Cascade.calibrate(docs.limit(0), rules).stages
    ] == list(rules)
