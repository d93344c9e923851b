"""Detect license text anywhere in a document, using only built-in DataFrame functions.

Documents are split into overlapping windows of word shingles, and templates into windows at every
offset. Two windows are a candidate pair if their MinHash signatures match in any band. Candidates
are verified by exact containment: the fraction of the template's shingles found near the window.

Windows are short and each band is a single hash because the shortest notice is one shingle, whose
Jaccard similarity to a window containing it is only 1 / 6. `required_bands` returns the number of
bands that meets the requested miss probability even in that case. A verbatim run of ten template
words is never missed, because some document window then equals a template window.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tapeline.llm.license_texts import TEMPLATES, LicenseTemplate
from tapeline.llm.texts import sanitize_text

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 6
WINDOW_STEP = 3

# With the default band count, this limits the broadcast index to a few million small rows.
MAX_TEMPLATE_CHARACTERS = 400_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def required_bands(miss_probability: float) -> int:
    """Return the number of bands needed to meet `miss_probability` for a one-shingle template."""
    return math.ceil(math.log(miss_probability) / math.log(1 - 1 / WINDOW_SHINGLES))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-3,
) -> DataFrame:
    """Return one row per `doc_id` and detected `license`, with the highest template `containment`.

    Words are runs of letters and digits; case, punctuation and line breaks are ignored.
    `first_word` is the zero-based word offset of the earliest best match. A template must match
    within a segment of about three times its length, so shingles scattered across a long document
    do not count. Only the highest-scoring templates in each family are kept, including ties.

    Null or empty texts and templates shorter than three words never match. Rows with the same id,
    including null, are reported together. Other columns are ignored.
    """
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"scan for 1 to {MAX_TEMPLATE_CHARACTERS} template characters at a time"
        )
    num_bands = required_bands(miss_probability)
    template_shingles = _with_shingles(
        _build_template_table(docs.sparkSession, templates)
    )
    index = _minhash_signatures(
        template_shingles.withColumn("span", size("shingles") + WINDOW_SHINGLES),
        1,
        num_bands,
    )
    index = index.select("band_key", "template", "span").distinct()

    doc_shingles = _with_shingles(docs.select("doc_id", "text"))
    band_matches = _minhash_signatures(doc_shingles, WINDOW_STEP, num_bands).join(
        broadcast(index), "band_key"
    )
    # Align nearby band matches to the same segment so that it is verified only once.
    span = col("span")
    segment_start = greatest(col("start") - col("start") % span - span, lit(0))
    segment = F.slice("shingles", segment_start + 1, 3 * span).alias("stretch")
    candidates = band_matches.select(
        "doc_id", "template", segment_start.alias("first"), segment
    ).distinct()

    overlap = array_intersect("stretch", "shingles")
    metrics = {
        "containment": try_divide(size(overlap), size(array_distinct("shingles"))),
        "first_word": col("first") + array_position("stretch", get(overlap, 0)) - 1,
    }
    matches = candidates.join(broadcast(template_shingles), "template").withColumns(
        metrics
    )
    matches = _select_best_matches(
        matches.filter(col("containment") >= min_containment), "family", "license"
    )
    family_max = F.max("containment").over(Window.partitionBy("doc_id", "family"))
    return _select_best_matches(
        matches.withColumn("rivals", family_max).filter("containment = rivals"),
        "license",
    )


def _select_best_matches(matches: DataFrame, *keys: str) -> DataFrame:
    sort_key = struct(-col("containment"), "first_word")
    return matches.groupBy("doc_id", *keys).agg(
        F.max("containment").alias("containment"),
        min_by("first_word", sort_key).alias("first_word"),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    template_ids = spark.range(len(templates), numPartitions=1).toDF("template")
    columns = zip(LicenseTemplate._fields, zip(*templates))
    return template_ids.withColumns(
        {name: lit(list(values))[col("template")] for name, values in columns}
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace `text` with `shingles`, an array of shingle hashes in text order."""
    extracted_words = regexp_extract_all(lower(sanitize_text()), lit(_WORD_PATTERN), 0)
    words = col("words")

    def hash_shingle(word: Column, index: Column) -> Column:
        return xxhash64(
            word, *(words[index + offset] for offset in range(1, SHINGLE_WORDS))
        )

    num_shingles = greatest(size(words) - (SHINGLE_WORDS - 1), lit(0))
    shingles = transform(F.slice(words, 1, num_shingles), hash_shingle)
    return (
        df.withColumn("words", extracted_words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _minhash_signatures(df: DataFrame, step: int, num_bands: int) -> DataFrame:
    """Return one row per window `start` and band, with the window's MinHash as `band_key`.

    Exploded rows and scalar expressions support whole-stage codegen, unlike higher-order functions.
    """
    shingles = col("shingles")
    num_shingles = size("shingles")
    last_start = greatest(num_shingles - WINDOW_SHINGLES + step - 1, lit(0))
    starts = when(num_shingles > 0, sequence(lit(0), last_start, lit(step)))
    seeds = array(*(xxhash64(lit(band)) for band in range(num_bands)))
    window = (
        shingles[least(col("start") + i, num_shingles - 1)]
        for i in range(WINDOW_SHINGLES)
    )
    minhash = least(*(xxhash64(shingle.bitwiseXOR(col("seed"))) for shingle in window))
    windows = df.withColumn("start", explode(starts))
    return (
        windows.withColumn("seed", explode(seeds))
        .withColumn("band_key", minhash)
        .drop("seed")
    )
