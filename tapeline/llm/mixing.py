"""Mix sources according to target weights, with a cap on document repetitions.

Targets are computed by capped water-filling. Each source contributes as many full epochs as fit in
its target, plus a partial epoch up to a cutoff in a seeded random ordering of its documents. Each
document only needs comparing with that cutoff, so the sampling plan has one row per source and can
be applied without shuffling any text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from tapeline.llm.staging import stage, with_prefix_sum
from tapeline.llm.texts import WORD_PATTERN
from tapeline.operators.joins import join_lookup

# Split the random sort keys into 4,096 buckets so that only one bucket per source needs sorting.
_DRAW_BUCKET_SHIFT = 52


class Mixture:
    """A weighted mixture of `docs` (`doc_id`, `text`, `source`), measured in words.

    `weights` is either a DataFrame of `source` and `weight`, or a sequence assigned round-robin to
    the sources in name order, nulls last. A budget of `scale` times the corpus word count is
    allocated by weight. Each source is capped at `max_epochs` times its own word count; the excess
    is redistributed, or left unused if all sources are capped. The sampled word count is within
    half a document of each target.

    Null is a valid source, null texts count as zero words, and sources with no words or no weight
    are excluded. Rows with the same source and id are all counted, and are sampled as one document.
    The result is deterministic for a given `seed`, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] | DataFrame,
        max_epochs: int = 3,
        scale: float = 1.0,
        seed: int = 0,
    ):
        self._docs, self._seed = docs, seed
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        self._sizes = stage(
            docs.select("doc_id", "source", word_count.alias("size"), *self._lots())
        )
        sources = self._sizes.groupBy("pool", "source").agg(
            F.sum("size").alias("source_size")
        )
        targets = _fill(stage(_assign_weights(sources, weights)), max_epochs, scale)
        self.sources = stage(
            targets.join(_sampling_cutoffs(self._sizes, targets), "pool", "left")
        )

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each input row.

        Columns: `doc_id`, `size`, `source_size`, `target`, `taken`, `repetitions` and `source`.
        """
        return self._decide(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * col("repetitions")).alias("taken"),
            "repetitions",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns, once per repetition."""
        with_repetitions = self._decide(
            self._docs.select(struct("*").alias("row"), *self._lots())
        )
        copies = explode(array_repeat(lit(0), col("repetitions")))
        return with_repetitions.select("row", copies).select("row.*")

    def _lots(self) -> list[Column]:
        """Return the non-null source key (`pool`) and the seeded random sort key (`draw`)."""
        fallback_key = when(col("doc_id").isNull(), col("text"))
        sort_key = xxhash64(lit(self._seed), col("doc_id").cast("long"), fallback_key)
        return [_source_key().alias("pool"), sort_key.alias("draw")]

    def _decide(self, df: DataFrame) -> DataFrame:
        plan = self.sources.select(
            "pool", "source_size", "target", "epochs", "last_draw"
        )
        in_partial_epoch = coalesce(col("draw") <= col("last_draw"), lit(False))
        joined = join_lookup(df, plan, ["pool"], "inner", "draw")
        return joined.withColumn(
            "repetitions", col("epochs") + in_partial_epoch.cast("int")
        )


def _source_key() -> Column:
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _assign_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key().alias("pool")).agg(
            F.sum("weight").alias("weight")
        )
        weight = greatest(col("weight").cast("double"), lit(0.0))
        return sources.join(source_weights, "pool", "left").withColumn("weight", weight)
    if not weights or min(weights) < 0:
        raise ValueError("weights must be given, and none may be negative")
    ranked = with_prefix_sum(sources, "turn", lit(1), [asc_nulls_last("source")])
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[col("turn") % len(weights)]).drop(
        "turn"
    )


def _fill(sources: DataFrame, max_epochs: int, scale: float) -> DataFrame:
    """Compute each source's `target` word count and full `epochs` by capped water-filling.

    Words per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    size = col("source_size")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > size * max_epochs
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, size * max_epochs).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (scale * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
    target = least(weight * words_per_weight, (size * max_epochs).cast("double"))
    epochs = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    return sources.withColumns({"target": target, "epochs": epochs})


def _sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's `last_draw`, the inclusive sort key cutoff for its partial epoch."""
    partial_epoch_words = col("target") - col("epochs") * col("source_size")
    bucketed = sizes.filter("size > 0").withColumn(
        "stretch", shiftright("draw", _DRAW_BUCKET_SHIFT)
    )

    def remaining_budget(order_col: str) -> Column:
        running_total = F.sum("size").over(
            Window.partitionBy("pool").orderBy(order_col)
        )
        return col("missing") - (running_total - col("size"))

    cutoff_buckets = (
        bucketed.groupBy("pool", "stretch")
        .agg(F.sum("size").alias("size"))
        .join(targets.select("pool", partial_epoch_words.alias("missing")), "pool")
        .withColumn("missing", remaining_budget("stretch"))
        .filter("missing > 0 AND missing <= size")
        .drop("size")
    )
    last_sampled_key = F.max(when(col("size") / 2 <= col("missing"), col("draw")))
    fallback_cutoff = try_subtract(F.min("draw"), lit(1))
    return (
        bucketed.join(cutoff_buckets, ["pool", "stretch"])
        .groupBy("pool", "missing", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("missing", remaining_budget("draw"))
        .groupBy("pool")
        .agg(coalesce(last_sampled_key, fallback_cutoff).alias("last_draw"))
    )
