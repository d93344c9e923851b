"""Detect near-duplicate documents by the exact Jaccard similarity of their word shingles.

Each document is represented by its distinct `width`-word shingles, with ASCII letters lowercased; a
shorter text forms a single shingle. Two documents match if their Jaccard similarity is at least
`threshold`. Exact duplicates enter the similarity join only once, and documents with too many
unique shingles are pruned beforehand.

Null texts, texts with no words and rows with a null id never match. Rows that share an id are
treated as separate documents. Other columns are ignored.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from tapeline.llm.prefix_join import PrefixJoin
from tapeline.llm.shingles import count_shingles, shingle_hashes
from tapeline.llm.staging import Scratch, stage
from tapeline.llm.texts import select_id_and_text, sanitize_text
from tapeline.operators.joins import join_lookup


def duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `copy_of` and the text `digest` for each row.

    `component_id` is the smallest id in the row's connected component, and `copy_of` is the
    smallest id with identical text. Either may be the row's own id.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_stats, shingle_sets, prefix_join = _prepare_similarity_join(
            docs, threshold, width, scratch
        )
        labelled = scratch.stage(
            prefix_join.components().join(shingle_sets.drop("elements"), "node")
        )
        component_ids = labelled.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        near_duplicates = labelled.join(
            scratch.stage(component_ids), "component"
        ).select("digest", "component_id")
        exact_duplicates = (
            _distinct_texts(doc_stats).filter("copies > 1").select("digest", "doc_id")
        )
        groups = stage(
            near_duplicates.unionByName(exact_duplicates, allowMissingColumns=True)
            .groupBy("digest")
            .agg(
                F.min("component_id").alias("component_id"),
                F.min("doc_id").alias("copy_of"),
            )
        )

    def resolve_id(*id_cols: str) -> Column:
        return when(col("doc_id").isNotNull(), coalesce(*id_cols, "doc_id"))

    return doc_stats.join(groups, "digest", "left").select(
        "doc_id",
        "n_shingles",
        resolve_id("component_id", "copy_of").alias("component_id"),
        resolve_id("copy_of").alias("copy_of"),
        "digest",
    )


def similar_pairs(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Return all matching pairs of distinct texts as `doc_id`, `other_id` and `similarity`.

    Each text is identified by its smallest id, and `other_id` is the larger of the pair. The number
    of pairs is quadratic in the size of a near-duplicate group, so prefer `duplicate_groups` unless
    you need the pairs themselves.
    """
    with Scratch(docs.sparkSession) as scratch:
        pairs = _distinct_text_pairs(
            *_prepare_similarity_join(docs, threshold, width, scratch)
        )
        id_cols = ["host_text.doc_id", "guest_text.doc_id"]
        ordered_ids = [
            least(*id_cols).alias("doc_id"),
            greatest(*id_cols).alias("other_id"),
        ]
        return stage(pairs.select(*ordered_ids, "similarity"))


def link_counts(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Return each row's `doc_id` and `n_links`, the number of other rows it matches.

    Exact duplicates are counted without generating their pairs. For distinct texts, the cost is the
    same as in `similar_pairs`.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_stats, shingle_sets, prefix_join = _prepare_similarity_join(
            docs, threshold, width, scratch
        )
        both_directions = array(
            struct("host_text.digest", "guest_text.copies"),
            struct("guest_text.digest", "host_text.copies"),
        )
        near_counts = _distinct_text_pairs(doc_stats, shingle_sets, prefix_join).select(
            inline(both_directions)
        )
        exact_counts = _distinct_texts(doc_stats).select("digest", col("copies") - 1)
        counts = (
            near_counts.union(exact_counts)
            .groupBy("digest")
            .agg(F.sum("copies").alias("n_links"))
        )
        counts = stage(counts.filter("n_links > 0"))
    n_links = coalesce(when(_is_matchable(), col("n_links")), lit(0))
    return doc_stats.join(counts, "digest", "left").select(
        "doc_id", n_links.alias("n_links")
    )


def deduplicate_documents(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep all unmatched rows and one row per connected component, preserving all columns.

    The retained row is the one whose id equals `component_id`. The smallest digest breaks ties.
    """
    groups = duplicate_groups(docs, threshold, width).filter(_is_matchable())
    # Repartition to avoid skew: the join on digest puts all copies of a text in one task.
    decisions = stage(
        groups.repartition("doc_id")
        .groupBy("doc_id", "digest", "component_id")
        .count()
        .withColumn("stays", col("doc_id") == col("component_id"))
    )
    # Only rows with a duplicate id need a shuffle to deduplicate.
    canonical = decisions.filter("stays")
    duplicate_ids = (
        canonical.groupBy("doc_id")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    tied = canonical.join(duplicate_ids, "doc_id", "left_semi")
    join_keys = ["doc_id", "digest"]
    dropped_or_tied = stage(
        decisions.filter("NOT stays").unionByName(tied).select(*join_keys, "stays")
    )
    rows = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long"), _text_digest()
    )
    flagged = join_lookup(rows, dropped_or_tied, join_keys, "left")
    deduplicated = flagged.filter("stays IS NULL").select("row")
    if not dropped_or_tied.filter("stays").isEmpty():
        canonical_row = min_by("row", "digest").alias("row")
        deduplicated = deduplicated.union(
            flagged.filter("stays").groupBy("doc_id").agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")


def _prepare_similarity_join(
    docs: DataFrame, threshold: float, width: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame, PrefixJoin]:
    """Return per-row shingle counts, the distinct candidate texts' shingle sets, and their join."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    doc_stats = stage(count_shingles(select_id_and_text(docs, _text_digest()), width))
    size = col("n_shingles")
    is_candidate = (
        size - col("n_unique")
    ) * min_jaccard.denominator >= size * min_jaccard.numerator
    candidate_ids = _distinct_texts(doc_stats.filter(is_candidate)).select("doc_id")
    texts = join_lookup(
        select_id_and_text(docs), scratch.stage(candidate_ids), ["doc_id"], "left_semi"
    )
    shingle_sets = texts.select(
        "doc_id", _text_digest(), shingle_hashes("text", width).alias("elements")
    )
    shingle_sets = scratch.stage(
        shingle_sets.withColumn("node", monotonically_increasing_id())
    )
    return doc_stats, shingle_sets, PrefixJoin(shingle_sets, min_jaccard, scratch)


def _distinct_text_pairs(
    doc_stats: DataFrame, shingle_sets: DataFrame, prefix_join: PrefixJoin
) -> DataFrame:
    """Return all matching pairs, with `host_text` and `guest_text` structs for the two sides.

    Each struct holds the text's `digest`, smallest `doc_id` and number of `copies`.
    """
    nodes = shingle_sets.groupBy("digest").agg(F.min("node").alias("node"))
    texts = nodes.join(_distinct_texts(doc_stats), "digest")
    pairs = prefix_join.links()
    for side in ("host", "guest"):
        text_info = struct("digest", "doc_id", "copies").alias(f"{side}_text")
        pairs = pairs.join(texts.select(col("node").alias(side), text_info), side)
    return pairs


def _distinct_texts(doc_stats: DataFrame) -> DataFrame:
    by_digest = doc_stats.filter(_is_matchable()).groupBy("digest")
    return by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))


def _is_matchable() -> Column:
    return col("doc_id").isNotNull() & (col("n_shingles") > 0)


def _text_digest() -> Column:
    """Return the text's SHA-256, truncated to 128 bits.

    MD5 is unsuitable because web data contains MD5 collisions.
    """
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32)).alias("digest")
