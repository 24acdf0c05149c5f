"""The document-term matrix of job titles, in long format and as sparse vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    expr,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from fitloom.functions.text import terms
from fitloom.operators.lookup import Lookup
from fitloom.operators.ordering import with_position
from fitloom.sources.tables import JOB_TITLES, TEST, TRAIN, Source

# Category values that mark a title as unlabelled, in addition to null.
MISSING_CATEGORY_VALUES = ("", "NA")


def as_documents(titles_df: DataFrame) -> DataFrame:
    """Tokenize titles and return ``title_id``, ``category`` (null if unlabelled) and ``terms``."""
    category = when(
        ~col("job_category").isin(*MISSING_CATEGORY_VALUES), col("job_category")
    )
    return titles_df.select(
        "title_id", category.alias("category"), terms(col("job_title")).alias("terms")
    )


def documents(spark: SparkSession, source: Source) -> DataFrame:
    return as_documents(JOB_TITLES.read(spark, source))


def term_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each term occurs in each title."""
    # A title's terms are all in one row, so run-length encoding the sorted array counts them without a shuffle.
    run_ends_expr = "filter(transform(terms, (term, i) -> i + 1), n -> get(terms, n) is distinct from terms[n - 1])"
    run_lengths_expr = "transform(ends, (n, i) -> (terms[n - 1] as term, n - coalesce(get(ends, i - 1), 0L) as term_count))"
    return (
        documents(spark, source)
        .select("title_id", sort_array("terms").alias("terms"))
        .withColumn("ends", expr(run_ends_expr))
        .select("title_id", inline(expr(run_lengths_expr)))
    )


def vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Build an indexed vocabulary from all titles, with term and document frequencies."""
    # Appending each title's distinct terms to its term array yields both frequencies in a single shuffle by term.
    exploded_df = documents(spark, source).select(
        "category",
        size("terms").alias("uses"),
        posexplode(concat("terms", array_distinct("terms"))).alias("place", "term"),
    )
    is_occurrence = col("place") < col("uses")
    counts_df = exploded_df.groupBy("term").agg(
        count_if(is_occurrence).alias("occurrences"),
        count_if(~is_occurrence).alias("titles"),
        count_if(~is_occurrence & col("category").isNotNull()).alias("labelled_titles"),
    )
    return with_position(counts_df, ["term"], "term_index").select(
        "term", "term_index", *counts_df.columns[1:]
    )


def presence_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Encode labelled (train) and unlabelled (test) titles as sparse binary vectors over a shared vocabulary."""
    titles_df = documents(spark, source)
    title_terms_df = titles_df.select(
        "title_id", "category", explode_outer(array_distinct("terms")).alias("term")
    )
    vocab_df = with_position(
        title_terms_df.select("term").dropna().distinct(), ["term"], "term_index"
    )
    vocab_lookup, (vocab_size,) = Lookup.measured(vocab_df, count("*"))
    term_indexes = sort_array(collect_list(col("term_index").cast("int")))
    return (
        vocab_lookup.attach(title_terms_df, ["term"])
        .groupBy(
            "title_id",
            when(col("category").isNull(), TEST).otherwise(TRAIN).alias("split"),
            "category",
        )
        .agg(
            term_indexes.alias("term_indexes"),
            lit(vocab_size).cast("int").alias("width"),
        )
    )


JOBS = (term_counts, vocabulary, presence_vectors)
