"""Heuristic quality filters, applied as a cascade that short-circuits on the first rule to reject a document.

Rule order affects the cost but not the result. Each rule's cost and rejections are profiled on
a sample, and the rules are ordered by rejections per unit cost (Babu et al., 2004). All rules
are column expressions, so applying the cascade requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fitloom.llm.columns import (
    WORD_PATTERN,
    bind_once,
    empty_if_null,
    hash_uniform,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
REPEAT_WINDOW = 3
MIN_WORDS = 50


class Measures(NamedTuple):
    """Text statistics used by the quality rules. All are 0 for null text or text with no words."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column, words: Column | None = None) -> "Measures":
        """Build expressions that are evaluated only when a rule needs them. Pass ``words`` to skip tokenization."""
        text, words = empty_if_null(text), split_words(text) if words is None else words
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            bind_once(
                bind_once(words, _window_hashes), _count_words_in_repeated_windows
            ),
        )
        return cls(*(count.cast("bigint") for count in counts))

    @classmethod
    def stored(cls) -> "Measures":
        """Return references to precomputed measure columns."""
        return cls(*map(col, cls._fields))


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        start_words,
        lambda word, i: xxhash64(
            word, *(words[i + k] for k in range(1, REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams, in O(n log n) regardless of how repetitive the text is.

    Duplicates are found by sorting the n-gram hashes in ``windows``. Removing them leaves the unique
    n-grams in text order, so a single two-pointer scan classifies every n-gram without searching.
    """

    def count_covered_words(unique_hashes: Column) -> Column:
        def make_state(
            unique_index: Column, uncovered: Column, covered: Column
        ) -> Column:
            return struct(
                unique_index.alias("passed"),
                uncovered.alias("uncovered"),
                covered.alias("covered"),
            )

        def update_state(acc: Column, ngram_hash: Column) -> Column:
            if_unique = make_state(acc.passed + 1, acc.uncovered + 1, acc.covered)
            if_duplicate = make_state(
                acc.passed,
                lit(1),
                acc.covered + least(acc.uncovered, lit(REPEAT_WINDOW)),
            )
            return when(
                ngram_hash == get(unique_hashes, acc.passed), if_unique
            ).otherwise(if_duplicate)

        return aggregate(
            windows, make_state(lit(0), lit(REPEAT_WINDOW), lit(0)), update_state
        ).covered

    def count_repeated_words(duplicates: Column) -> Column:
        return when(size(duplicates) == 0, 0).otherwise(
            bind_once(array_except(windows, duplicates), count_covered_words)
        )

    def find_duplicates(sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes, lambda ngram_hash, i: ngram_hash == get(sorted_hashes, i + 1)
        )

    return bind_once(
        bind_once(sort_array(windows), find_duplicates), count_repeated_words
    )


def base_rules(measures: Measures) -> dict[str, Column]:
    """Return the minimum quality rules for training text. A rule evaluates to true for documents it rejects."""
    return {
        "too_short": measures.n_words < MIN_WORDS,
        "repeated_phrases": 2 * measures.n_repeat_words > measures.n_words,
    }


def standard_rules(text: Column, measures: Measures | None = None) -> dict[str, Column]:
    """Return the base rules plus quality heuristics that apply to any space-delimited language."""
    measures, text = measures or Measures.of(text), empty_if_null(text)

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return base_rules(measures) | {
        "odd_word_length": ~try_divide(measures.word_chars, measures.n_words).between(
            2, 15
        ),
        "many_symbols": 4 * measures.n_symbols > measures.n_words,
        "repeated_lines": (measures.n_dup_lines > 0)
        & (2 * measures.n_dup_lines > count_matches("\n") + 1),
        "mostly_capitals": count_matches(r"\p{Lu}") > 0.5 * measures.word_chars,
        "few_letters": count_matches(r"[^\p{L}\p{M}\s]") > 0.4 * measures.word_chars,
        "broken_encoding": text.contains(REPLACEMENT_CHAR)
        & (count_matches(REPLACEMENT_CHAR) > 0.01 * length(text)),
        "filler_text": text.rlike("(?i)lorem ipsum"),
    }


class FilterStage(NamedTuple):
    """A rule with its mean evaluation time per document and its standalone rejection rate on the sample."""

    name: str
    rejects: Column
    nanoseconds: float
    selectivity: float


@dataclass(frozen=True)
class Cascade:
    """Filter rules in evaluation order. A rule that evaluates to null does not reject the row."""

    stages: Sequence[FilterStage]

    @classmethod
    def calibrate(
        cls, docs_df: DataFrame, rules: Mapping[str, Column], sample_rows: int = 1000
    ) -> "Cascade":
        """Profile all rules on about ``sample_rows`` random documents and choose their evaluation order.

        Each stage uses the rule with the most rejections per unit cost among the remaining documents.
        Ties are broken by lower cost, then by input order, so an empty table keeps the input order.
        """
        # Unlike DataFrame.sample, a filter is pushed below projections, so columns are computed only for sampled rows.
        sample_df = docs_df.filter(
            hash_uniform("doc_id") * docs_df.count() < sample_rows
        )
        return cls(
            order_rules(
                rules, _profile_rules(sample_df, list(rules.values())).collect()
            )
        )

    @property
    def rejected_by(self) -> Column:
        """The name of the first rule that rejects the row, or null. Later rules are not evaluated."""
        return coalesce(*(when(stage.rejects, stage.name) for stage in self.stages))

    def judge(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``kept`` flag, checking each row's full text independently. Null or empty text fails the base rules."""
        return docs_df.withColumn("kept", self.rejected_by.isNull())


def _profile_rules(sample_df: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """Group the sample by ``rejections``, returning the ``documents`` count and total ``nanoseconds`` per rule.

    Spark does not collapse or reorder projections that read the clock, so each one times only its own rule.
    """

    def nano_time() -> Column:
        return (
            java_method(lit("java.lang.System"), lit("nanoTime"))
            .cast("bigint")
            .alias("time")
        )

    unused_prefix = "_" * max(map(len, sample_df.columns))
    timing_cols = [f"{unused_prefix}{i}" for i in range(len(rules) + 1)]
    for col_name, rule in zip(timing_cols, [lit(False), *rules]):
        sample_df = sample_df.withColumn(
            col_name, struct(rule.eqNullSafe(True).alias("rejects"), nano_time())
        )
    durations = [
        F.sum(col(col_name).time - col(prev_name).time)
        for prev_name, col_name in pairwise(timing_cols)
    ]
    rejections = array(*(col(col_name).rejects for col_name in timing_cols[1:])).alias(
        "rejections"
    )
    return sample_df.groupBy(rejections).agg(
        F.count("*").alias("documents"), array(*durations).alias("nanoseconds")
    )


def order_rules(
    rules: Mapping[str, Column], profile_rows: Sequence[Row]
) -> list[FilterStage]:
    """Order rules greedily using profile rows with ``rejections``, ``documents`` and ``nanoseconds``."""
    sample_size = max(sum(row.documents for row in profile_rows), 1)

    def rejection_rate(rule_index: int, rows: Sequence[Row]) -> float:
        return (
            sum(row.documents for row in rows if row.rejections[rule_index])
            / sample_size
        )

    def mean_cost(rule_index: int) -> float:
        return max(
            sum(row.nanoseconds[rule_index] for row in profile_rows) / sample_size, 1.0
        )

    pending = {
        i: FilterStage(*rule, mean_cost(i), rejection_rate(i, profile_rows))
        for i, rule in enumerate(rules.items())
    }
    stages, remaining_rows = [], profile_rows
    while pending:
        best_index = min(
            pending,
            key=lambda i: (
                -rejection_rate(i, remaining_rows) / mean_cost(i),
                mean_cost(i),
            ),
        )
        stages.append(pending.pop(best_index))
        remaining_rows = [
            row for row in remaining_rows if not row.rejections[best_index]
        ]
    return stages
