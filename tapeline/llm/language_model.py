"""Text scoring with a hidden Markov language model trained on the corpus itself.

States emit symbols, and symbols emit words. Each frequent word has its own symbol. Other words are
bucketed into suffix classes, where their probability is proportional to their smoothed count. This
bounds the size of the emission tables while still giving every corpus word its own probability.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    log10,
    monotonically_increasing_id,
    substring,
)

from tapeline.llm.lexicon import (
    COMMON_TERMS,
    CommonTerms,
    most_frequent_terms,
    count_terms,
    metric_total,
    sum_rare_term_metrics,
)
from tapeline.llm.markov import SYMBOL_DTYPE, train_markov_model
from tapeline.llm.staging import stage
from tapeline.llm.texts import (
    Terms,
    iter_blocks,
    from_binary,
    select_id_and_text,
    split_lowercase_words,
    reduce_segments,
    to_binary,
)

_SMOOTHING = 0.5
_SUFFIX_BYTES = 3
_NUM_SUFFIX_CLASSES = 1024
# With fewer occurrences, a word's emission probabilities would overfit to noise.
_MIN_SYMBOL_COUNT = 10
_TERM_METRICS = ("known", "lift")


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    num_states: int = 8,
    word_symbols: int = 8192,
    tolerance: float = 0.005,
    max_passes: int = 20,
    seed: int = 0,
    common_terms: int = COMMON_TERMS,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score the full text of every row.

    Texts are tokenized into ASCII-lowercased words followed by an end token. The output columns are
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (unigram log10 probability with add-0.5 smoothing), `score` (log10 probability
    under the model) and the model's `perplexity`.

    Null or empty text yields only the end token, and a null `held_out` is treated as false.
    Duplicate rows are counted and scored separately. Without training data, smoothing alone keeps
    the scores finite. `word_symbols` limits how many words get their own symbol.
    """
    if word_symbols + _NUM_SUFFIX_CLASSES > np.iinfo(SYMBOL_DTYPE).max:
        raise ValueError("too many word symbols")
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_id_and_text(docs, held_out.alias("held_out"))

    counts_df = count_terms(texts, _tokenize, ~col("held_out"))
    vocab_df = stage(counts_df.withColumnRenamed("selected", "count")).withColumns(
        {
            "known": (col("count") > 0).cast("long"),
            "lift": log10(1 + col("count") / _SMOOTHING),
        }
    )
    symbol_table = _SymbolTable(vocab_df, word_symbols)
    encoded_df = stage(
        _encode(texts, symbol_table, CommonTerms(vocab_df, _TERM_METRICS, common_terms))
    )
    masses = symbol_table.masses
    model = train_markov_model(
        encoded_df.filter("NOT held_out"),
        masses / masses.sum(),
        num_states,
        tolerance,
        max_passes,
        seed,
    )

    @arrow_udf("double")
    def score_symbols(sequences: pa.Array) -> pa.Array:
        symbols, offsets = from_binary(sequences, SYMBOL_DTYPE)
        log_likelihoods = model.log_likelihoods(symbols, offsets) / np.log(10)
        return pa.array(
            log_likelihoods - reduce_segments(np.log10(masses)[symbols], offsets)
        )

    scored_df = encoded_df.withColumn("symbol_score", score_symbols("symbols"))
    scored_df = scored_df.join(
        sum_rare_term_metrics(encoded_df, vocab_df.filter("count > 0"), _TERM_METRICS),
        "row",
        "left",
    )
    num_tokens = col("n_tokens")
    count_score = metric_total("lift") + num_tokens * float(np.log10(_SMOOTHING))
    smoothed_total = symbol_table.tokens + _SMOOTHING * (symbol_table.words + 1)
    score = count_score + col("symbol_score")
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        metric_total("known").alias("n_known"),
        lit(symbol_table.tokens).cast("long").alias("train_tokens"),
        (count_score - num_tokens * float(np.log10(smoothed_total))).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(lit(10.0), -score / num_tokens).alias("perplexity"),
    )


class _SymbolTable:
    """Word-to-symbol mapping, with each symbol's total smoothed word count in `masses`.

    Each suffix class reserves one extra word's smoothing mass for out-of-vocabulary words.
    """

    def __init__(self, vocab_df: DataFrame, word_symbols: int):
        suffix = substring("term", -_SUFFIX_BYTES, _SUFFIX_BYTES)
        class_counts = (
            vocab_df.filter("count > 0")
            .groupBy(crc32(suffix) % _NUM_SUFFIX_CLASSES)
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        frequent_df = vocab_df.filter(col("count") >= _MIN_SYMBOL_COUNT)
        top_terms = sorted(
            most_frequent_terms(frequent_df, "count", word_symbols)
            .select("term", "count")
            .collect()
        )
        self.tokens = sum(num_tokens for _, num_tokens, _ in class_counts)
        self.words = sum(num_words for _, _, num_words in class_counts)
        self._own = {
            bytes(term): _NUM_SUFFIX_CLASSES + i
            for i, (term, _) in enumerate(top_terms)
        }
        self.masses = np.full(_NUM_SUFFIX_CLASSES + len(top_terms), _SMOOTHING)
        for symbol, num_tokens, num_words in class_counts:
            self.masses[symbol] += num_tokens + _SMOOTHING * num_words
        for term, count in top_terms:
            self.masses[self._own[bytes(term)]] += count
            self.masses[_suffix_class(term)] -= count + _SMOOTHING

    def symbols(self, tokens: Terms) -> np.ndarray:
        get_word_symbol = self._own.get
        symbols = [
            get_word_symbol(term) or _suffix_class(term) for term in tokens.spellings()
        ]
        return np.array(symbols, SYMBOL_DTYPE)[tokens.codes]


def _suffix_class(term: bytes) -> int:
    return zlib.crc32(term[-_SUFFIX_BYTES:]) % _NUM_SUFFIX_CLASSES


def _tokenize(texts: pa.Array) -> Terms:
    """Split each text into words and append an empty-string end token, which no word can match."""
    distinct_terms, codes, offsets = split_lowercase_words(texts)
    return Terms(
        pa.concat_arrays([distinct_terms, pa.array([""], distinct_terms.type)]),
        np.insert(codes, offsets[1:], len(distinct_terms)),
        offsets + np.arange(len(offsets)),
    )


def _encode(
    texts: DataFrame, symbol_table: _SymbolTable, common_terms: CommonTerms
) -> DataFrame:
    """Encode each text as `symbols`, the only column training reads, and sum its term metrics."""

    def encode_batches(batches):
        for block in iter_blocks(batches):
            tokens = _tokenize(block["text"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "held_out": block["held_out"],
                    "n_tokens": tokens.lengths(),
                    "symbols": to_binary(symbol_table.symbols(tokens), tokens.bounds),
                    **common_terms.sum_over(tokens),
                }
            )

    schema = f"doc_id long, held_out boolean, n_tokens long, symbols binary, {common_terms.schema}"
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )
