"""Execution plan for the similarity join.

1. Compute a signature for every document in one scan, and collapse exact duplicates into one text.
2. Prune candidate pairs that share an LSH band, using only their signatures.
3. Re-read only the texts in the remaining pairs and verify them on their full shingle sets.
   Colliding texts are grouped into ``home`` blocks, so a text is shuffled once per block that
   contains a candidate match, rather than once per match or band.
4. Merge the link counts and local components from each task into similarity classes.

Oversized buckets and home groups are salted into blocks, and each pair of blocks forms a task-sized tile.
Nothing is capped: counting links requires a quadratic number of comparisons within a group of near duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from fitloom.llm.batches import map_texts
from fitloom.llm.jaccard.components import connected_components
from fitloom.llm.jaccard.sketches import Similarity
from fitloom.llm.jaccard.tiles import (
    LINK_SCHEMA,
    CANDIDATE_SCHEMA,
    map_tiles,
    screen,
    verify,
)
from fitloom.operators.lookup import join_lookup
from fitloom.operators.salting import row_hash
from fitloom.workspace import materialize

TEXTS_PER_BLOCK = 2000

# When sizing home blocks, this many shingles count as one additional text.
SHINGLES_PER_TEXT = 250


def similarity_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Cluster similar documents, returning one row per ``doc_id`` with its ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents, including exact duplicates, whose similarity to this one
    is at or above the threshold. ``class_id`` is the smallest id in the document's connected component.
    Null texts and texts without words have no links. Rows with a null id are ignored, and rows sharing an id
    count as one document, using the text with the smallest hash. ``block_texts`` only affects task size.
    """
    sketches = materialize(_sketch_docs(docs, similarity))
    texts = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("text_id"), count("*").alias("copies"))
    )
    candidates = map_tiles(
        _build_band_tiles(texts, similarity, block_texts),
        partial(screen, similarity),
        CANDIDATE_SCHEMA,
    )
    links = materialize(
        map_tiles(
            _build_text_tiles(docs, texts, candidates),
            partial(verify, similarity),
            LINK_SCHEMA,
        )
    )

    roots = connected_components(
        links.withColumnRenamed("text_id", "node")
    ).withColumnRenamed("node", "text_id")
    classes = (
        texts.join(
            links.groupBy("text_id").agg(F.sum("links").alias("links")),
            "text_id",
            "left",
        )
        .filter("copies > 1 or links > 0")
        .join(roots, "text_id", "left")
        .selectExpr(
            "fingerprint",
            "nvl(root, text_id) as class_id",
            "copies - 1 + nvl(links, 0) as n_links",
        )
    )
    return join_lookup(
        sketches.select("doc_id", "fingerprint"), classes, ["fingerprint"]
    ).selectExpr(
        "doc_id", "nvl(class_id, doc_id) as class_id", "nvl(n_links, 0) as n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each similarity class, plus all rows with a null id.

    Rows sharing an id are deduplicated to one row with the text that was compared. If ids are unique and
    the set of dropped ids is small enough to broadcast, the retained texts are never shuffled.
    """
    duplicates = (
        similarity_classes(docs, similarity)
        .filter("class_id < doc_id")
        .select("doc_id", "class_id")
    )
    retained = join_lookup(
        docs.select("doc_id", struct("*").alias("row")), duplicates, ["doc_id"]
    ).filter("class_id is null")
    if (
        docs.groupBy("doc_id")
        .count()
        .filter("doc_id is not null and count > 1")
        .isEmpty()
    ):
        return retained.select("row.*")
    ranked = retained.filter("doc_id is not null").withColumn(
        "rank", struct(_fingerprint("row.text"), row_hash(retained))
    )
    deduplicated = ranked.groupBy("doc_id").agg(min_by("row", "rank").alias("row"))
    return docs.filter("doc_id is null").union(deduplicated.select("row.*"))


def _fingerprint(text_column: str) -> Column:
    return unhex(sha2(text_column, 256)).alias("fingerprint")


def _fingerprint_docs(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id is not null").select(
        col("doc_id").cast("bigint"), _fingerprint("text"), "text"
    )


def _sketch_docs(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = similarity.shingles(texts)
        signatures = pa.array(
            [row.tobytes() for row in similarity.signatures(shingles)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [np.diff(shingles.bounds), signatures], ["n_shingles", "signature"]
        )

    sketches = map_texts(
        compute_sketches, "text", "struct<n_shingles: bigint, signature: binary>"
    )
    rows = _fingerprint_docs(docs).select(
        "doc_id", struct("fingerprint", sketches.alias("sketch")).alias("text")
    )
    return (
        rows.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "text.fingerprint", "text.sketch.*")
    )


def _home_block(group_column: str, n_blocks: Column) -> Column:
    return xxhash64(group_column, pmod(xxhash64("text_id"), n_blocks))


def _build_band_tiles(
    texts: DataFrame, similarity: Similarity, block_texts: int
) -> DataFrame:
    """Replicate each text's signature and ``home`` block to its tiles in every LSH bucket shared with another text."""
    band_bytes = 2 * similarity.band_size
    buckets = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    bucket_entries = texts.select(
        "text_id", posexplode(array(*buckets)).alias("band", "bucket")
    )
    bucket_sizes = bucket_entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("text_id").alias("anchor")
    )
    colliding = materialize(
        join_lookup(bucket_entries, bucket_sizes.filter("size > 1"), ["bucket"])
        .filter("size is not null")
        .groupBy("text_id")
        .agg(
            F.min("anchor").alias("anchor"),
            collect_list(struct("band", "bucket", "size")).alias("buckets"),
        )
        .join(texts.select("text_id", "n_shingles", "signature"), "text_id")
    )
    weighted_size = count("*") + F.sum("n_shingles") / SHINGLES_PER_TEXT
    skewed_anchors = (
        colliding.groupBy("anchor")
        .agg(ceil(weighted_size / block_texts).alias("parts"))
        .filter("parts > 1")
    )
    home_block = _home_block("anchor", coalesce("parts", lit(1)))
    n_blocks = ceil(col("size") / block_texts)
    other_block = xxhash64("bucket", "other_part")
    return (
        join_lookup(colliding, skewed_anchors, ["anchor"])
        .select("text_id", "signature", home_block.alias("home"), inline("buckets"))
        .withColumn("block", _home_block("bucket", n_blocks))
        .withColumn("other_part", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", other_block), "high": greatest("block", other_block)}
        )
        .select("low", "high", "block", "band", "text_id", "home", "signature")
    )


def _build_text_tiles(
    docs: DataFrame, texts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Replicate each candidate's ``text`` and ``copies`` count to every tile where it has a potential match."""
    candidate_tiles = (
        candidates.groupBy("text_id")
        .agg(collect_set(struct("low", "high", "block")).alias("tiles"))
        .join(texts.select("text_id", "fingerprint", "copies"), "text_id")
    )
    joined = join_lookup(
        _fingerprint_docs(docs).withColumnRenamed("doc_id", "text_id"),
        candidate_tiles,
        ["text_id", "fingerprint"],
    )
    deduplicated = joined.filter("copies is not null").dropDuplicates(["text_id"])
    return deduplicated.select(inline("tiles"), "text_id", "copies", "text")
