"""Jobs that apply the corpus operators, with production settings, to the tables in a source directory."""

import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, greatest, inline, lit

from fitloom.llm.batches import list_offsets, map_texts
from fitloom.llm.bpe import BpeCodec, BpeVocabulary
from fitloom.llm.columns import empty_if_null, word_count, split_words
from fitloom.llm.jaccard import similarity_classes
from fitloom.llm.line_templates import RecurringLines
from fitloom.llm.mixing import Mixture, round_robin_weights
from fitloom.llm.neighbours import find_nearest_neighbours
from fitloom.llm.quality import Cascade, Measures, base_rules, standard_rules
from fitloom.llm.sharding import ShardedCorpus, reshard, stored_size
from fitloom.llm.tables import DOCUMENTS, LABELS
from fitloom.llm.token_counts import UnigramVocabulary, with_token_counts
from fitloom.llm.toxicity import ToxicityClassifier
from fitloom.llm.urls import ALLOW, BLOCK, UrlClassifier, UrlRule, classify_urls
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import EMBEDDINGS
from fitloom.workspace import materialize

NUM_SHARDS = 8
UNIGRAM_PIECES = "piece_bpe_32k.model"
BPE_VOCABULARY = "word_bpe_49k.json"
NEIGHBOURS, QUERY_EVERY = 5, 50
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def even_shards(corpus: ShardedCorpus, output: str | None = None) -> DataFrame:
    """Reshard a corpus into eight shards of roughly equal byte size and return each document's new location.

    Sizes and checksums are read back from the files; a null text has size zero. ``law`` names the balancing
    criterion. ``grown_shard`` is null because placement with an additional shard needs a separate flow.
    """
    resharded = reshard(
        corpus, NUM_SHARDS, Outputs(corpus.spark, output).path("shards")
    ).corpus
    return resharded.read().select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(empty_if_null("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document, to budget a training run."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        _tokenizer_path(UNIGRAM_PIECES, tokenizers)
    )
    return with_token_counts(DOCUMENTS.read(spark, source), vocabulary).select(
        "doc_id", "lang", "source", "n_tokens"
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality metrics, whether it fails the base rules and whether it passes the full cascade."""
    text, metrics = col("text"), Measures.stored()
    docs = DOCUMENTS.read(spark, source, ["doc_id", "text"]).withColumn(
        "words", split_words(text)
    )
    docs_with_metrics = docs.withColumns(Measures.of(text, col("words"))._asdict())
    evaluated_docs = Cascade.calibrate(
        docs_with_metrics, standard_rules(text, metrics)
    ).judge(docs_with_metrics)
    base_failed = greatest(*base_rules(metrics).values())
    return evaluated_docs.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def build_corpus_codec(docs: DataFrame, tokenizers: str | None = None) -> BpeCodec:
    return BpeCodec.compile(
        docs, BpeVocabulary(_tokenizer_path(BPE_VOCABULARY, tokenizers))
    )


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document and return SHA-256 digests for auditing a tokenised corpus.

    Token ids are hashed as little-endian 32-bit integers, decoded texts as UTF-8.
    """
    docs = DOCUMENTS.read(spark, source)
    codec = build_corpus_codec(docs, tokenizers)

    def compute_digests(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode_batch(texts)
        flat_ids = token_ids.flatten().to_numpy().astype("<u4")
        offsets = list_offsets(token_ids)
        columns = {
            "n_tokens": np.diff(offsets),
            "ids_sha256": [
                hashlib.sha256(flat_ids[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ],
            "decoded_sha256": [
                hashlib.sha256(text.as_buffer()).hexdigest()
                for text in codec.decode_batch(token_ids)
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    digest_schema = (
        "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    )
    return docs.select(
        "doc_id", inline(array(map_texts(compute_digests, "text", digest_schema)))
    )


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = EMBEDDINGS.read(spark, source)
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def fit_corpus_mixture(docs: DataFrame, size: Column) -> Mixture:
    return Mixture.fit(
        docs,
        size,
        round_robin_weights(SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_COPIES,
        stratum="lang",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan how many words to sample per document, with round-robin source weights 5, 2, 1 and a 150% corpus budget.

    Each document is sampled at most twice, and language proportions are preserved as far as that cap allows.
    """
    docs = DOCUMENTS.read(spark, source)
    doc_sizes = materialize(
        docs.select("doc_id", "source", "lang", word_count("text").alias("size"))
    )
    sampling_plan = fit_corpus_mixture(doc_sizes, col("size")).with_copies(doc_sizes)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return sampling_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a classifier trained on the labelled URLs."""
    classified_pages = classify_urls(pages, UrlClassifier.fit(labelled_urls), URL_RULES)
    return classified_pages.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.round("block_chance", 6).alias("block_chance"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are reserved for evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_corpus_toxicity(spark: SparkSession, docs: DataFrame, source: str) -> Column:
    """Train a toxicity classifier on ``docs``, excluding holdout labels, and return its score column for ``text``."""
    train_labels = LABELS.read(spark, source).filter(~is_held_out(col("doc_id")))
    return ToxicityClassifier.fit(docs, train_labels).score("text")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and classify it as toxic if the score is at least 0.3."""
    docs = DOCUMENTS.read(spark, source)
    score = score_corpus_toxicity(spark, docs, source)
    scored_docs = docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def without_recurring_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents, keeping them only in the first such document."""
    docs = DOCUMENTS.read(spark, source, ["doc_id", "text"])
    return RecurringLines.find(docs).remove(docs)


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to near-duplicate clusters, linking those with word 5-gram Jaccard similarity of at least 0.8."""
    return similarity_classes(DOCUMENTS.read(spark, source))


JOBS = (
    token_counts,
    quality_report,
    bpe_round_trip,
    similar_embeddings,
    source_mix,
    toxicity_scores,
    without_recurring_lines,
    near_duplicate_classes,
)
