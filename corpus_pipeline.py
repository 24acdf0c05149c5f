"""Pipeline that turns raw documents into token ids for a training data mixture.

Each stage reads the full output of the previous one and is written to Parquet before the next starts.
Null and empty texts pass the filters and produce no token ids. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from fitloom.llm import jobs
from fitloom.llm.columns import WORD_PATTERN, word_count
from fitloom.llm.jaccard import drop_near_duplicates
from fitloom.llm.line_templates import RecurringLines
from fitloom.llm.tables import DOCUMENTS
from fitloom.sources.outputs import CommitStore, Outputs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on voter outputs and the labels in ``sf_dir``."""
    return docs.filter(
        jobs.score_corpus_toxicity(spark, docs, sf_dir) < jobs.TOXICITY_THRESHOLD
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``. Documents that lose all their words are dropped."""
    packed = docs.select("doc_id", "text", struct("*").alias("document"))
    cleaned = (
        RecurringLines.find(docs)
        .remove(packed)
        .filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN))
    )
    n_chars = when(col("n_removed") == 0, col("document.n_chars")).otherwise(
        length("text")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(document.alias("document")).select("document.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Repeated documents keep their id."""
    return jobs.fit_corpus_mixture(docs, word_count("text")).mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its BPE ``token_ids`` and the token count, ``n_tokens``."""
    encoded = jobs.build_corpus_codec(docs).encode(docs).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", keep_one_per_class),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. A rerun with the same ``output`` skips committed stages."""
    docs = DOCUMENTS.read(spark, sf_dir)
    outputs = Outputs(spark, output)
    for name, stage in STAGES:
        store = CommitStore(spark, outputs.path(name))
        docs = spark.read.parquet(
            store.latest() or store.write_next(stage(spark, docs, sf_dir).write.parquet)
        )
    return docs
