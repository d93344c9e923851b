"""Groups of symbols that repeatedly spike together.

An event is a (minute, direction) pair, and two symbols are linked if they share at least two
events. In a market-wide move most symbols share one, so symbol pairs are never enumerated. Instead:

- symbols with identical events are deduplicated into one pattern, which is processed once;
- an inverted index maps each join key to a bitmap of symbols, stored as one 63-bit word per row;
- between symbols with few events ("quiet"), the join key is a pair of events. Every match is then
  a link, and sharing a single event costs nothing, however many symbols have it;
- a symbol with many events ("restless") would produce too many pairs, so matches involving one use
  single events as join keys, and the links are the bits set under at least two keys.

The split by set size follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees", 2018.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tapeline.functions.clock import MINUTE, period_number
from tapeline.operators.components import component_roots
from tapeline.operators.joins import join_tiled
from tapeline.operators.spikes import filter_spike_bars
from tapeline.storage import materialize

_WORD_BITS = 63


def co_spike_groups(minute_bars: DataFrame, quiet_events: int = 64) -> DataFrame:
    """Return each spiking symbol with its spike count, link count and group (connected component).

    A group is named after its lowest symbol; a symbol without links is a group of one.
    `quiet_events` only affects the join strategy, not the result.
    """
    symbols = materialize(_events_by_symbol(minute_bars))
    candidates = symbols.filter(size("events") > 1)
    patterns = candidates.groupBy("events").agg(F.min("id").alias("pattern"))
    bitmaps = materialize(_linked_symbol_bitmaps(patterns, candidates, quiet_events))

    # Subtract one because a pattern's bitmap includes the symbol itself.
    link_counts = bitmaps.groupBy("pattern").agg(
        (F.sum(bit_count("bits")) - 1).alias("links")
    )
    roots = component_roots(_spanning_edges(bitmaps)).withColumnRenamed("node", "id")
    members = symbols.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    groups = members.groupBy("root").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    return (
        members.join(patterns.join(link_counts, "pattern"), "events", "left")
        .join(groups, "root")
        .select(
            "symbol",
            size("events").cast("long").alias("spike_count"),
            coalesce("links", lit(0)).alias("link_count"),
            "group_symbol",
            "group_size",
        )
    )


def _events_by_symbol(minute_bars: DataFrame) -> DataFrame:
    """Collect each symbol's sorted `events` and assign it an `id`.

    Similar symbols get nearby ids so that they share bitmap words.
    """
    event = period_number("bar_start", MINUTE) * 2 + (col("change_pct") > 0).cast("int")
    return (
        filter_spike_bars(minute_bars)
        .groupBy("symbol")
        .agg(sort_array(collect_list(event)).alias("events"))
        .sortWithinPartitions("events", "symbol")
        .withColumn("id", monotonically_increasing_id())
    )


def _linked_symbol_bitmaps(
    patterns: DataFrame, symbols: DataFrame, quiet_events: int
) -> DataFrame:
    """Return each pattern's bitmap of symbols sharing at least two events, one row per `word`."""
    is_quiet = size("events") <= quiet_events
    pair_keys = _pair_keys()
    quiet_keys = _event_keys("quiet")
    restless_keys = _event_keys("restless")
    index_keys = when(is_quiet, concat(pair_keys, quiet_keys)).otherwise(restless_keys)
    probe_keys = concat(when(is_quiet, pair_keys).otherwise(quiet_keys), restless_keys)

    bitmaps = (
        symbols.select("id", explode(index_keys).alias("key"))
        .groupBy("key", expr(f"id div {_WORD_BITS}").alias("word"))
        .agg(expr(f"bit_or(shiftleft(1L, int(id % {_WORD_BITS})))").alias("bits"))
    )
    probes = patterns.select(
        "pattern", "events", posexplode(probe_keys).alias("place", "key")
    )
    # Single-event keys are contiguous, so their positions are distinct modulo the event count.
    probes = probes.select(
        "pattern", "key", (col("place") % size("events")).alias("place")
    )
    max_events = symbols.agg(F.max(size("events"))).first()[0] or 0
    return (
        join_tiled(probes, bitmaps, "key", spread_by="word")
        .groupBy("pattern", "word")
        .agg(_aggregate_link_bits(max_events.bit_length()).alias("bits"))
        .filter("bits != 0")
    )


def _aggregate_link_bits(num_digits: int) -> Column:
    """Aggregate the bits that are set under a pair key or under at least two single-event keys.

    Distinct positions (`place`) differ in some binary digit. A bit is therefore set twice if and
    only if, for some digit, it is set both at a position where that digit is 0 and where it is 1.
    """

    def bit_or_if(condition: Column) -> Column:
        return bit_or(when(condition, col("bits")).otherwise(0))

    digit_flags = (
        col("place").bitwiseAND(1 << digit) != 0 for digit in range(num_digits)
    )
    repeated_bits = (
        bit_or_if(is_set).bitwiseAND(bit_or_if(~is_set)) for is_set in digit_flags
    )
    pair_bits = bit_or_if(col("key.kind") == "pair")
    return functools.reduce(
        lambda acc, bits: acc.bitwiseOR(bits), repeated_bits, pair_bits
    )


def _pair_keys() -> Column:
    def pair_with_later_events(event: Column, index: Column) -> Column:
        later_events = F.slice("events", index + 2, size("events") - index - 1)
        return transform(later_events, lambda other: _make_key("pair", event, other))

    return flatten(transform("events", pair_with_later_events))


def _event_keys(kind: str) -> Column:
    return transform("events", lambda event: _make_key(kind, event, event))


def _make_key(kind: str, first: Column, second: Column) -> Column:
    return struct(lit(kind).alias("kind"), first.alias("first"), second.alias("second"))


def _spanning_edges(bitmaps: DataFrame) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full link graph.

    Each bitmap word's lowest member is connected to the pattern and to the word's other members.
    """
    bits = col("bits")
    word_start = col("word") * _WORD_BITS
    lowest_member = (word_start + bit_count(bits.bitwiseXOR(bits - 1)) - 1).alias(
        "lowest"
    )
    intra_word_edges = (
        bitmaps.select("word", "bits")
        .distinct()
        .withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .filter(bit_get(bits, "bit") == 1)
        .select(word_start + col("bit"), lowest_member)
    )
    return bitmaps.select("pattern", lowest_member).union(intra_word_edges)
