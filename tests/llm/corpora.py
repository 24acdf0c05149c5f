"""Small test corpora. All texts are synthetic, including the malformed and toxic examples."""

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.llm.columns import WORD_PATTERN
from fitloom.llm.tables import DOCUMENTS
from fitloom.workspace import create_small_dataframe

SYLLABLES = "ba ke di mo nu ra se ti vo lu ña çé".split()

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row block part file size count label weight tokens line_no version removed leaf fingerprint votes tilt "
    "cutoff stratum document first text_id _salt _key _lookup_doc_id"
).split()


def generate_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate random text from synthetic words. Different seeds rarely share word sequences."""
    syllables = np.random.default_rng(seed).choice(SYLLABLES, (num_words, 3))
    separators = [
        "\n" if index % words_per_line == words_per_line - 1 else " "
        for index in range(num_words)
    ]
    return "".join(
        "".join(word) + separator for word, separator in zip(syllables, separators)
    ).strip()


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded   and\ttabbed \r\n\r\nwith blank lines\n",
    "no\u00a0break\u2003spaces\u3000and\x1fseparators\x85here\x00too",
    "ΟΔΟΣ İstanbul STRAßE cafe\u0301 \u0301mark 日本語のテキスト 👩‍👩‍👧 it's 3.14",
    "x" * 5000,
    "again and " * 3000,
    generate_text(0, 20_000),
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame, cycling through source and language values that both include null."""
    rows = [
        (
            doc_id,
            text,
            ("en", "fr", None)[index % 3],
            ("b", "a", None, "B")[index % 4],
            text and len(text) or None,
        )
        for index, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS.schema).coalesce(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with edge-case texts, duplicate IDs (same or different text), null IDs and colliding columns."""
    texts = [
        *EDGE_CASE_TEXTS,
        "said twice",
        "said twice",
        "first draft",
        "second draft",
        "nameless",
        "unnamed",
    ]
    return with_conflicting_columns(
        documents(
            spark,
            texts,
            [*range(len(EDGE_CASE_TEXTS)), -7, -7, 2**62, 2**62, None, None],
        )
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert set(result.select(CONFLICTING_COLUMNS).collect()) == {
        tuple(CONFLICTING_COLUMNS)
    }


def assert_no_python_udfs(result: DataFrame, capsys) -> None:
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
