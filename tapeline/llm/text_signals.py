"""Text statistics used as signals for quality scoring."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tapeline.llm.texts import (
    Terms,
    filter_parts,
    from_binary,
    iter_block_slices,
    split_words,
    reduce_segments,
    sanitize_text,
)

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words within a run of three that the text has twice or more",
    "n_lines": "lines with a word",
    "n_plain_words": "words of letters, in lower case after the first, with usual punctuation",
    "n_letterless_words": "words without a letter",
    "n_capital_words": "words whose letters are all capitals",
    "n_stop_words": "words out of STOP_WORDS",
    "n_insults": "words out of INSULTS",
    "n_sentences": "words that end a sentence",
    "n_exclamations": "exclamation marks",
    "top_word_count": "occurrences of the commonest word",
}

SYMBOLS = b"#*$%&|<>"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as by be are this from at or an have not
    le la les de des du un une et en est que qui dans pour sur pas au il elle
    der die das und ist zu den von mit nicht ein eine sich auf für im dem
    el los las y una por con para es se del no
""".split()

# Common English insults.
INSULTS = "clown dumb fool idiot imbecile jerk loser moron pathetic scum stupid worthless".split()

_PLAIN_WORD_PATTERN = (
    r"""^["'(“‘«¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*["')”’»]?[.,;:!?]?["')”’»]?$"""
)
_CLOSING_PUNCTUATION = "\"')”’»"


def text_signals(text: Column | str = "text") -> Column:
    """Return a struct of `SIGNALS` computed over the full text. All are 0 for a null text."""

    @arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals(texts: pa.Array) -> pa.Array:
        block_signals = [
            _compute_signals(texts[span]) for span in iter_block_slices(texts)
        ]
        columns = [
            np.concatenate([block[name] for block in block_signals]) for name in SIGNALS
        ]
        return pa.StructArray.from_arrays(columns, list(SIGNALS))

    # Mark the UDF nondeterministic, or the optimizer may duplicate the call for each field access.
    return signals.asNondeterministic()(sanitize_text(text))


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    distinct_words, frequencies = words.frequencies()
    text_bytes, offsets = from_binary(texts, np.uint8)
    raw_lines = pc.split_pattern(texts, "\n")
    lines = filter_parts(
        raw_lines, pc.not_equal(pc.ascii_trim_whitespace(raw_lines.flatten()), "")
    )

    def sum_over_words(metric: pa.Array) -> np.ndarray:
        metric = metric.to_numpy(zero_copy_only=False)
        return reduce_segments(
            metric[distinct_words.codes] * frequencies, distinct_words.bounds
        )

    def count_chars(chars: bytes) -> np.ndarray:
        positions = np.flatnonzero(np.isin(np.arange(256), list(chars))[text_bytes])
        return np.diff(np.searchsorted(positions, offsets))

    vocab = words.distinct
    normalized = pc.ascii_lower(pc.ascii_rtrim(vocab, ".,;:!?"))
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim(vocab, _CLOSING_PUNCTUATION), -1)
    return {
        "n_words": words.lengths(),
        "word_chars": sum_over_words(pc.utf8_length(vocab)),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": lines.lengths() - lines.frequencies()[0].lengths(),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.lengths(),
        "n_plain_words": sum_over_words(
            pc.match_substring_regex(vocab, _PLAIN_WORD_PATTERN)
        ),
        "n_letterless_words": sum_over_words(
            pc.invert(pc.match_substring_regex(vocab, r"\pL"))
        ),
        "n_capital_words": sum_over_words(pc.utf8_is_upper(vocab)),
        "n_stop_words": sum_over_words(pc.is_in(vocab, pa.array(STOP_WORDS))),
        "n_insults": sum_over_words(pc.is_in(normalized, pa.array(INSULTS))),
        "n_sentences": sum_over_words(
            pc.is_in(last_chars, pa.array(list(".!?。！？।")))
        ),
        "n_exclamations": count_chars(b"!"),
        "top_word_count": reduce_segments(
            frequencies, distinct_words.bounds, np.maximum
        ),
    }


def _count_repeated_words(words: Terms) -> np.ndarray:
    """Count the words in each text that are part of a repeated trigram.

    Trigrams are factorized in two steps rather than hashed, so the count is exact.
    """
    codes = words.codes
    text_indices = words.owners()
    n_terms = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigrams, _ = pd.factorize(
        (text_indices[starts] * n_terms + codes[starts]) * n_terms + codes[starts + 1]
    )
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    trigrams, _ = pd.factorize(bigrams[is_repeated] * n_terms + codes[starts + 2])
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return reduce_segments(is_covered, words.bounds)
