"""Remove lines whose template recurs across documents, using a fixed-depth parse tree as in Drain (He et al., 2017).

A line's shape is its token sequence after masking tokens that look like numbers or addresses. The tree
routes each shape to a leaf by token count and leading tokens. Within a leaf, a shape is clustered with an
earlier shape that matches in enough positions, and the positions that differ become variable fields.

Drain processes lines sequentially. Here shapes are ranked, frequent ones first, and grouped by leader clustering:
each is assigned to the earliest similar leader or becomes a leader itself, as in an all-pairs comparison.
Two filters prune most comparisons without false negatives: a shape must share enough segments
with the rest of its leaf, and two shapes must share one of their rarest tokens (prefix filtering).
No leaf is ever collected into a single partition, the result is independent of row order, and the
implementation uses only joins, aggregations and column expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    log2,
    min_by,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fitloom.llm.columns import enrich_with_lookup, bind_once, word_count, split_words
from fitloom.operators.lookup import Lookup, join_lookup
from fitloom.operators.salting import salt_skewed_keys
from fitloom.workspace import materialize, materialize_as_table, create_small_dataframe

WILDCARD = "<*>"

# A token containing a digit, "@" or "://" is treated as a variable field.
_VARIABLE_FIELD_PATTERN = r"(?<!\S)\S*?(?:[0-9@]|://)\S*"

# Segments per allowed token mismatch. At this ratio, similar shapes share a fifth of their segments.
_SEGMENTS_PER_DIFFERENCE = 1.25

# Per-pass growth factor for the number of shapes compared per token. Affects the number of passes, not the result.
_WIDTH_GROWTH_FACTOR = 4

# "version" is a hash of the text, which distinguishes different texts with the same id.
_DOCUMENT_KEYS = ["doc_id", "version"]

_SHAPE_KEYS = ["leaf", "rank"]
_PAIR_SCHEMA = (
    "leaf bigint, rank bigint, shape bigint, leader bigint, joined_shape bigint"
)


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings: shapes merge at a token match ratio of ``similarity``; templates recur at ``min_documents``."""

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5


@dataclass(frozen=True)
class RecurringLines:
    """The recurring line templates of a corpus and their occurrences.

    Lines are split on line feeds. Lines without words never form templates, and a line consisting only of
    variable fields is left unmasked. Lines that match only in their wildcard positions are not similar.
    Duplicate rows count as one document, and a null id is treated like any other id.
    """

    occurrences: DataFrame
    members: DataFrame
    counts: DataFrame

    @classmethod
    def find(
        cls, docs: DataFrame, tree: TemplateTree = TemplateTree()
    ) -> "RecurringLines":
        """Find recurring templates, shuffling only hashes and the tokens of shapes that must be compared."""
        texts = docs.select("doc_id", xxhash64("text").alias("version"), "text")
        lines = _filter_lines_by_leaf_size(texts, tree)
        shapes = _rank_shapes(texts, lines)
        leader_lookup = Lookup.of(_assign_shapes_to_leaders(shapes, tree))

        def with_template_id(df: DataFrame) -> DataFrame:
            template_id = xxhash64("leaf", coalesce("joined_shape", "shape"))
            return leader_lookup.attach(df, ["leaf", "shape"]).withColumn(
                "template_id", template_id
            )

        line_nos = collect_set("line_no").alias("line_nos")
        doc_templates = materialize(
            with_template_id(lines)
            .groupBy("template_id", *_DOCUMENT_KEYS)
            .agg(line_nos)
        )
        template_counts = doc_templates.groupBy("template_id").agg(
            count("*").alias("documents"), F.min(struct(*_DOCUMENT_KEYS)).alias("first")
        )
        recurring_lookup = Lookup.of(
            template_counts.filter(col("documents") >= tree.min_documents)
        )
        occurrences = recurring_lookup.attach(doc_templates, ["template_id"]).filter(
            "documents is not null"
        )
        return cls(occurrences, with_template_id(shapes), recurring_lookup.table)

    def templates(self) -> DataFrame:
        """Return each recurring ``template`` (fields shown as ``<*>``), its ``documents`` count and ``first_doc_id``."""
        recurring_shapes = self.members.join(self.counts, "template_id", "left_semi")
        token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
            WILDCARD
        )
        ordered_tokens = sort_array(collect_list(struct("position", "token"))).token
        return (
            recurring_shapes.select(
                "template_id", posexplode("tokens").alias("position", "token")
            )
            .groupBy("template_id", "position")
            .agg(token.alias("token"))
            .groupBy("template_id")
            .agg(array_join(ordered_tokens, " ").alias("template"))
            .join(self.counts, "template_id")
            .select(
                "template_id",
                "template",
                "documents",
                col("first.doc_id").alias("first_doc_id"),
            )
        )

    def remove(self, docs: DataFrame, keep_first: bool = True) -> DataFrame:
        """Remove recurring lines from ``text`` and add ``n_lines`` (the original line count) and ``n_removed``.

        With ``keep_first``, each template's lines are kept in the document with the smallest id, so a heavily
        duplicated text is not lost entirely. No rows are dropped: a text may become empty, and nulls are preserved.
        """
        to_remove = (
            self.occurrences.filter(struct(*_DOCUMENT_KEYS) != col("first"))
            if keep_first
            else self.occurrences
        )
        removals_by_doc = to_remove.groupBy(*_DOCUMENT_KEYS).agg(
            flatten(collect_list("line_nos")).alias("removed")
        )
        text = col("row.text")
        removed_line_nos = col("removed")

        def rebuild_text(lines: Column) -> Column:
            retained_line_nos = array_except(
                sequence(lit(0), size(lines) - 1), removed_line_nos
            )
            return array_join(
                transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
        output_columns = {
            "text": when(removed_line_nos.isNull(), text).otherwise(
                bind_once(split(text, "\n"), rebuild_text)
            ),
            "n_lines": when(text != "", newline_count + 1).otherwise(0).cast("bigint"),
            "n_removed": coalesce(array_size(removed_line_nos), lit(0)).cast("bigint"),
        }
        join_keys = {"doc_id": col("doc_id"), "version": xxhash64("text")}
        return enrich_with_lookup(
            docs, Lookup.of(removals_by_doc), join_keys, output_columns
        )


def _masked_tokens(line: Column) -> Column:
    might_have_field = line.rlike("[0-9@/]")
    is_maskable = might_have_field & (
        regexp_count(line, lit(_VARIABLE_FIELD_PATTERN)) < word_count(line)
    )
    return split_words(
        when(
            is_maskable, regexp_replace(line, _VARIABLE_FIELD_PATTERN, WILDCARD)
        ).otherwise(line)
    )


def _filter_lines_by_leaf_size(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each line's ``leaf`` and ``shape`` hashes, dropping leaves with too few lines for a template to recur."""
    tokens = col("tokens")
    leaf = when(
        size(tokens) > 0,
        xxhash64(size(tokens), F.slice(tokens, 1, tree.leading_tokens)),
    )
    lines = materialize(
        texts.select(
            *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("tokens", _masked_tokens(col("line")))
        .select(
            *_DOCUMENT_KEYS,
            "line_no",
            leaf.alias("leaf"),
            xxhash64(tokens).alias("shape"),
        )
    ).filter("leaf is not null")
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= tree.min_documents)
    )
    return materialize(
        join_lookup(lines, frequent_leaves, ["leaf"])
        .filter("count is not null")
        .drop("count")
    )


def _rank_shapes(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each shape with the ``tokens`` of its first line and a ``rank`` that sorts frequent shapes first."""
    rarity = 63 - floor(log2(count("*")))
    rank = shiftleft(rarity, 57) + shiftrightunsigned("shape", 7)
    first_line = F.min(struct(*_DOCUMENT_KEYS, "line_no"))
    shapes_by_doc = (
        lines.groupBy("leaf", "shape")
        .agg(rank.alias("rank"), first_line.alias("first"))
        .groupBy(*(col("first")[name].alias(name) for name in _DOCUMENT_KEYS))
        .agg(
            collect_list(struct("leaf", "shape", "rank", "first.line_no")).alias(
                "shapes"
            )
        )
    )

    def attach_line_text(doc_lines: Column) -> Column:
        return transform(
            "shapes", lambda shape: shape.withField("line", doc_lines[shape.line_no])
        )

    source_docs = join_lookup(texts, shapes_by_doc, _DOCUMENT_KEYS).filter(
        "shapes is not null"
    )
    example_lines = source_docs.select(
        inline(bind_once(split("text", "\n"), attach_line_text))
    )
    return materialize(
        example_lines.select(
            "leaf", "shape", "rank", _masked_tokens(col("line")).alias("tokens")
        )
    )


def _max_differences(tree: TemplateTree) -> Column:
    """Return the maximum number of ``tokens`` that may differ between similar shapes."""
    return size("tokens") - ceil(F.round(size("tokens") * tree.similarity, 9))


def _filter_candidate_shapes(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Keep shapes that may be similar to another. Each segment unique to a shape implies at least one token mismatch."""
    suffix_length = size("tokens") - tree.leading_tokens
    max_differences = _max_differences(tree)
    num_segments = least(
        ceil(max_differences * _SEGMENTS_PER_DIFFERENCE) + 1, suffix_length
    )

    def hash_segment(segment_no: Column) -> Column:
        start, end = (
            tree.leading_tokens + floor(suffix_length * boundary / num_segments)
            for boundary in (segment_no - 1, segment_no)
        )
        return xxhash64(
            "leaf",
            segment_no,
            transform(sequence(start, end - 1), lambda i: col("tokens")[i]),
        )

    segments = (
        shapes.filter((suffix_length > 0) & (max_differences > 0))
        .withColumn("needed", num_segments - max_differences)
        .select(
            *_SHAPE_KEYS,
            "needed",
            explode(transform(sequence(lit(1), num_segments), hash_segment)).alias(
                "segment"
            ),
        )
    )
    shared_segment_counts = (
        segments.groupBy("segment")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_segments = join_lookup(segments, shared_segment_counts, ["segment"]).filter(
        "holders is not null or needed <= 0"
    )
    candidate_keys = (
        shared_segments.groupBy(*_SHAPE_KEYS, "needed")
        .count()
        .filter("count >= needed")
        .drop("needed")
    )
    return (
        join_lookup(shapes, candidate_keys, _SHAPE_KEYS)
        .filter("count is not null")
        .drop("count")
        .distinct()
    )


def _build_rare_token_keys(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Build a blocking ``key`` for each of a shape's rarest tokens that another shape has at the same position.

    The prefix is one token longer than the mismatch limit, so the rarest token shared by two similar shapes is a key
    of both. Wildcards are excluded, as similar shapes must share a constant token. ``n_keys`` counts a shape's keys.
    """
    tokens = shapes.select(
        *_SHAPE_KEYS,
        (_max_differences(tree) + 1).cast("int").alias("taken"),
        posexplode("tokens").alias("position", "token"),
    ).filter(col("token") != WILDCARD)
    keys = tokens.select(
        *_SHAPE_KEYS, "taken", xxhash64("leaf", "position", "token").alias("key")
    )
    shared_key_counts = (
        keys.groupBy("key").agg(count("*").alias("holders")).filter("holders > 1")
    )
    keys_by_frequency = sort_array(
        collect_list(struct(coalesce("holders", lit(1)).alias("holders"), "key"))
    )
    rarest_keys = F.filter(
        F.slice(keys_by_frequency, 1, col("taken")), lambda token: token.holders > 1
    )
    keys_by_shape = (
        join_lookup(keys, shared_key_counts, ["key"])
        .groupBy(*_SHAPE_KEYS, "taken")
        .agg(rarest_keys.alias("keys"))
    )
    return keys_by_shape.select(
        *_SHAPE_KEYS, size("keys").alias("n_keys"), inline("keys")
    )


def _find_similar_pairs(
    keys: DataFrame,
    leader_keys: DataFrame,
    width: int,
    shapes: DataFrame,
    tree: TemplateTree,
) -> DataFrame:
    """Pair each shape in ``keys`` with every similar ``leader`` in ``leader_keys`` whose rank is less than ``bound``.

    Each key has up to ``width`` candidate leaders. All variants of a template share a key, so skewed keys are salted.
    """
    leader_keys = leader_keys.selectExpr("leaf", "key", "rank as leader")
    keys, leader_keys, join_keys = salt_skewed_keys(
        keys, leader_keys, ["leaf", "key"], f"least(holders, {width})"
    )
    pairs = materialize(
        keys.join(leader_keys, join_keys)
        .filter("leader < bound")
        .select(*_SHAPE_KEYS, "leader")
        .distinct()
    )

    def select_paired_shapes(rank_column: str) -> DataFrame:
        ranks = pairs.selectExpr(
            "leaf", f"{rank_column} as rank", "true as is_compared"
        ).distinct()
        return join_lookup(shapes, ranks, _SHAPE_KEYS).filter("is_compared")

    followers = select_paired_shapes("rank")
    leaders = select_paired_shapes("leader")
    leaders = leaders.selectExpr(
        "leaf", "rank as leader", "shape as joined_shape", "tokens as leader_tokens"
    )
    pairs_with_tokens = join_lookup(pairs, leaders, ["leaf", "leader"]).join(
        followers, _SHAPE_KEYS
    )
    matching_tokens = F.filter(
        "tokens", lambda token, position: token == col("leader_tokens")[position]
    )
    similar_pairs = pairs_with_tokens.filter(
        size(matching_tokens) / size("tokens") >= tree.similarity
    )
    return similar_pairs.select(*_SHAPE_KEYS, "shape", "leader", "joined_shape")


def _assign_shapes_to_leaders(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the shapes that are similar to an earlier leader, with the earliest such leader as ``joined_shape``.

    Each pass compares unassigned shapes with the top ``width`` unassigned shapes per key. A shape in the top
    ``width`` for all its keys has been compared with every earlier candidate, and becomes a leader if none is similar.
    Leaders and their followers are excluded from later passes, avoiding an all-pairs comparison of template variants.
    Each pass assigns at least the earliest remaining shape of every leaf, and passes repeat until none remain.
    """
    candidates = materialize(_filter_candidate_shapes(shapes, tree))
    keys = unassigned_keys = materialize_as_table(
        _build_rare_token_keys(candidates, tree)
    )
    rank_in_key = row_number().over(Window.partitionBy("key").orderBy("rank"))
    assignments = create_small_dataframe(shapes.sparkSession, [], _PAIR_SCHEMA)
    width = 1
    while num_remaining := unassigned_keys.count():
        top_per_key = materialize(
            unassigned_keys.withColumn("place", rank_in_key).filter(
                col("place") <= width
            )
        )
        pairs = materialize(
            _find_similar_pairs(
                unassigned_keys.selectExpr("*", "rank as bound"),
                top_per_key,
                width,
                candidates,
                tree,
            )
        )
        fully_compared = (
            top_per_key.groupBy(*_SHAPE_KEYS, "n_keys").count().filter("count = n_keys")
        )
        new_leaders = fully_compared.join(pairs, _SHAPE_KEYS, "left_anti")
        leader_lookup = Lookup.of(
            new_leaders.selectExpr("leaf", "rank as leader", "true as is_elected")
        )
        followers = materialize_as_table(
            leader_lookup.attach(pairs, ["leaf", "leader"])
            .filter("is_elected")
            .drop("is_elected")
        )
        assigned_shapes = followers.select(*_SHAPE_KEYS).union(
            leader_lookup.table.select("leaf", "leader")
        )
        unassigned_keys = materialize_as_table(
            unassigned_keys.join(assigned_shapes, _SHAPE_KEYS, "left_anti")
        )
        assignments = assignments.unionByName(followers)
        if width < num_remaining:
            width *= _WIDTH_GROWTH_FACTOR

    # Recheck followers: a shape's earliest similar leader may have been selected after the shape was assigned.
    rank_bounds = assignments.groupBy(*_SHAPE_KEYS).agg(F.min("leader").alias("bound"))
    follower_keys, leader_keys = (
        keys.join(rank_bounds, _SHAPE_KEYS, how) for how in ("inner", "left_anti")
    )
    assignments = assignments.unionByName(
        _find_similar_pairs(follower_keys, leader_keys, width, candidates, tree)
    )
    return assignments.groupBy("leaf", "shape").agg(
        min_by("joined_shape", "leader").alias("joined_shape")
    )
