"""Exact Jaccard set similarity join using adaptive prefix filtering.

Based on Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012. Elements are sorted in a
global order of ascending frequency. If two sets must overlap in `o` elements, their first `m`
common elements precede the last `o - m` elements of either set. Similar sets therefore overlap in
their shortest prefixes (`m = 1`), and extending the prefixes by `m - 1` lets the filter require `m`
matches before a pair is verified. Each set uses the `m` with the lowest estimated cost.
"""

import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    every,
    explode,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeline.llm.staging import Scratch, shuffle_partitions
from tapeline.operators.components import component_roots

_MAX_MATCHES = 8
_SETS_PER_TILE = 256
_SMALL_GROUP_SIZE = 4
_ROUND_GROWTH_FACTOR = 16

_POSTING_COLUMNS = ("element", "node", "component", "size", "rank", "reach")


class PrefixJoin:
    """Similarity self-join of `sets` (`node`: unique long, `elements`: array of distinct longs).

    Two sets are linked if their Jaccard similarity is at least `threshold`.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, scratch: Scratch):
        self._threshold = threshold
        self._stage = scratch.stage
        self.sets = self._stage(self._with_prefixes(self._rarest_first(sets)))

    def links(self) -> DataFrame:
        """Return each linked pair once, as nodes `host` and `guest` with their `similarity`."""
        postings = self._contested(self._postings())
        return self._verify(self._candidates(postings.withColumn("hosting", lit(True))))

    def components(self) -> DataFrame:
        """Return the `component` label of every linked `node`. Some isolated nodes also appear.

        A cluster of near-duplicates has quadratically many links, but few are needed to connect
        it, so the join runs in rounds. Each round selects some sets as hosts (the probe side),
        compares them with sets in other components, and drops them from later rounds. A posting
        list starts with a single host. Later rounds sample more hosts, only from outside the
        list's largest component. Every candidate pair is compared unless it is already connected.
        """
        labels = self.sets.select("node", col("node").alias("component"))
        postings = self._postings()
        for round_id in itertools.count():
            postings = self._contested(postings)
            if postings.isEmpty():
                return labels
            postings = self._stage(
                postings.join(_choose_hosts(postings, round_id), "node")
            )
            links = self._verify(self._candidates(postings))
            merges = component_roots(
                self._stage(links.select("host_component", "guest_component"))
            )
            merges = merges.withColumnRenamed("node", "component")
            labels = _relabel_components(labels, merges)
            postings = _relabel_components(postings.filter("NOT hosting"), merges)

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Return each set's `size` and its shared elements as sorted (frequency, element) pairs."""
        elements = sets.select(
            "node", F.size("elements").cast("long").alias("size"), "elements"
        ).select("node", "size", explode("elements").alias("element"))
        counts = elements.groupBy("element").agg(F.count("*").alias("frequency"))
        # Materialize the counts so that AQE can split skewed join partitions for hot elements.
        frequencies = self._stage(counts.filter("frequency > 1"))
        ordered = sort_array(collect_list(struct("frequency", "element"))).alias(
            "ordered"
        )
        return (
            elements.join(frequencies, "element").groupBy("node", "size").agg(ordered)
        )

    def _with_prefixes(self, sets: DataFrame) -> DataFrame:
        """Choose each set's required number of `matches` and the corresponding `prefix`.

        Elements unique to a set sort first and cannot match, so only the `shared` elements are
        kept. A set with no shared element in its shortest prefix has no links and is dropped.
        """
        min_prefix_length = (
            F.size("ordered") - _ceil_fraction(col("size"), self._threshold) + 1
        )

        def estimate_candidates(start: Column, length: Column) -> Column:
            elements = F.slice("ordered", start.cast("int"), length.cast("int"))
            return aggregate(elements, lit(0.0), lambda acc, x: acc + x.frequency - 1)

        def estimate_cost(matches: Column) -> Column:
            # Every candidate costs a prefix comparison. A candidate that reaches verification
            # accounts for at least `matches` of the extended prefix's index hits.
            hits = col("meetings")
            to_verify = least(
                hits,
                (hits + estimate_candidates(col("shortest") + 1, matches - 1))
                / matches,
            )
            cost = hits * (col("shortest") + matches - 1) + to_verify * col("size")
            return struct(cost.alias("cost"), matches.alias("matches"))

        max_matches = least(
            lit(_MAX_MATCHES), _ceil_fraction(col("size"), self._threshold)
        )
        cheapest = array_min(transform(sequence(lit(1), max_matches), estimate_cost))
        shared = col("ordered.element")
        return (
            sets.withColumn("shortest", min_prefix_length.cast("int"))
            .filter("shortest > 0")
            .withColumn("meetings", estimate_candidates(lit(1), col("shortest")))
            .withColumn("matches", cheapest["matches"].cast("int"))
            .select(
                "node",
                "size",
                "shortest",
                "matches",
                F.slice(shared, 1, col("shortest") + col("matches") - 1).alias(
                    "prefix"
                ),
                shared.alias("shared"),
            )
        )

    def _postings(self) -> DataFrame:
        """Build an inverted index with one row per element of each set's shortest prefix.

        `reach` is the maximum possible overlap if the element is the first match. Sets with few
        unique elements are central among their near-duplicates and get a low `rank`.
        """
        n_shared = F.size("shared")
        rank = shiftleft(col("size") - n_shared, 32) + F.hash("node")
        prefixes = self.sets.select(
            "node",
            col("node").alias("component"),
            "size",
            rank.alias("rank"),
            n_shared.alias("reach"),
            F.slice("shared", 1, col("shortest")).alias("prefix"),
        )
        postings = prefixes.select("*", posexplode("prefix").alias("place", "element"))
        return postings.withColumn("reach", col("reach") - col("place"))

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Keep postings that could still connect two components, and add posting list statistics.

        `crowd` is the length of the element's posting list before filtering.
        """
        postings = postings.select(*_POSTING_COLUMNS)
        largest_component = max_by(
            "component", shiftleft("sets", 32) + F.hash("component")
        )
        min_aggs = [F.min(name).alias(name) for name in ("size", "rank")]
        element_stats = (
            postings.groupBy("element", "component")
            .agg(F.count("*").alias("sets"), *min_aggs)
            .groupBy("element")
            .agg(
                F.sum("sets").alias("crowd"),
                F.max("sets").alias("majority"),
                largest_component.alias("largest"),
                F.min("size").alias("least_size"),
                F.min("rank").alias("least_rank"),
            )
            .filter("majority < crowd")
        )
        can_match = col("reach") >= self._overlap(col("size"), col("least_size"))
        active_postings = postings.join(self._stage(element_stats), "element").filter(
            can_match
        )
        return self._stage(
            active_postings.select(
                *_POSTING_COLUMNS,
                "crowd",
                (col("crowd") - col("majority")).alias("outsiders"),
                (col("component") != col("largest")).alias("outside"),
                (col("rank") == col("least_rank")).alias("leading"),
            )
        )

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Pair each host with the sets in other components that share a posting list with it.

        The join key is salted with `tile`, so no task pairs a host with over a few hundred sets.
        """
        n_partitions = shuffle_partitions(postings.sparkSession)

        def salt_join_side(df: DataFrame, tile: Column, alias: str) -> DataFrame:
            payload = struct("node", "component", "size", "reach", "hosting").alias(
                alias
            )
            salted = df.select("element", tile.alias("tile"), payload)
            return salted.repartition(n_partitions, "element", "tile")

        n_tiles = ceil(col("crowd") / _SETS_PER_TILE).cast("int")
        hosts = salt_join_side(
            postings.filter("hosting"), explode(sequence(lit(0), n_tiles - 1)), "h"
        )
        guests = salt_join_side(postings, pmod(F.hash("node"), n_tiles), "g")
        host, guest = col("h"), col("g")
        return (
            hosts.join(guests, ["element", "tile"])
            .filter(host.component != guest.component)
            .filter(~guest.hosting | (host.node < guest.node))
            .filter(
                least(host.reach, guest.reach) >= self._overlap(host.size, guest.size)
            )
            .select(
                host.node.alias("host"),
                guest.node.alias("guest"),
                host.component.alias("host_component"),
                guest.component.alias("guest_component"),
            )
            .distinct()
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return pairs whose prefix overlap is at least the smaller of their required `matches`."""
        pairs = self._meetings(postings)
        host = col("host_set")
        guest = col("guest_set")
        matches = F.size(array_intersect(host.prefix, guest.prefix))
        joined = self._with_sets(pairs, "matches", "prefix")
        return joined.filter(matches >= least(host.matches, guest.matches)).select(
            pairs.columns
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        host = col("host_set")
        guest = col("guest_set")
        overlap = F.size(array_intersect(host.shared, guest.shared))
        similarity = overlap / (host.size + guest.size - overlap)
        return (
            self._with_sets(pairs, "size", "shared")
            .filter(overlap >= self._overlap(host.size, guest.size))
            .select(*pairs.columns, similarity.alias("similarity"))
        )

    def _with_sets(self, pairs: DataFrame, *fields: str) -> DataFrame:
        for side in ("host", "guest"):
            payload = struct(*fields).alias(f"{side}_set")
            pairs = pairs.join(self.sets.select(col("node").alias(side), payload), side)
        return pairs

    def _overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap that sets of these sizes need to reach the threshold."""
        return _ceil_fraction(
            size + other_size, self._threshold / (1 + self._threshold)
        )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute `ceil(count * fraction)` using integer arithmetic."""
    dividend = count * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", dividend, lit(fraction.denominator))


def _choose_hosts(postings: DataFrame, round_id: int) -> DataFrame:
    if round_id == 0:
        is_host = every("leading") | (F.max("crowd") <= _SMALL_GROUP_SIZE)
    else:
        pool_size = F.max(when(col("outside"), col("outsiders")))
        is_sampled = pmod(xxhash64("node", lit(round_id)), pool_size) < float(
            _ROUND_GROWTH_FACTOR**round_id
        )
        is_host = coalesce(is_sampled, lit(False))
    return postings.groupBy("node").agg(is_host.alias("hosting"))


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(merges, "component", "left")
    return joined.withColumn("component", coalesce("root", "component")).drop("root")
