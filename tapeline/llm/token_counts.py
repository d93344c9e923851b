"""Token counting without materializing token ids.

Pre-tokens are tokenized independently, and a corpus has far fewer distinct pre-tokens than words.
Each distinct pre-token is therefore tokenized once, and a document's count is the sum of its
pre-tokens' token counts weighted by frequency.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id, octet_length

from tapeline.llm.lexicon import (
    COMMON_TERMS,
    CommonTerms,
    count_terms,
    metric_total,
    sum_rare_term_metrics,
)
from tapeline.llm.staging import stage
from tapeline.llm.texts import iter_blocks, select_id_and_text
from tapeline.llm.tokenizing import Encoder


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common_terms: int = COMMON_TERMS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 text size) and `n_tokens` for each row.

    The count matches the tokenizer library's for the full text, without truncation or BOS/EOS
    tokens. A special token in the text counts as one token. Null and empty texts have zero tokens.
    Duplicate rows and rows with a null id are counted like any other. `max_common_terms` limits how
    much of the vocabulary is broadcast and does not affect the result.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_file)
    texts = select_id_and_text(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )

    @arrow_udf("long")
    def count_subwords(terms: pa.Array) -> pa.Array:
        return pa.array(encoder.count_pieces(terms.to_pylist()), pa.int64())

    term_counts = count_terms(texts, encoder.pre_tokens)
    vocab = stage(
        term_counts.select(
            "term", "occurrences", count_subwords("term").alias("pieces")
        )
    )
    common = CommonTerms(vocab, ["pieces"], max_common_terms)

    def sum_common_terms(batches):
        for block in iter_blocks(batches):
            sums = common.sum_over(encoder.pre_tokens(block["text"]))
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "n_bytes": block["n_bytes"], **sums}
            )

    partial_sums = texts.mapInArrow(
        sum_common_terms, f"doc_id long, n_bytes long, {common.schema}"
    )
    partial_sums = stage(partial_sums.withColumn("row", monotonically_increasing_id()))
    joined = partial_sums.join(
        sum_rare_term_metrics(partial_sums, vocab, ["pieces"]), "row", "left"
    )
    return joined.select("doc_id", "n_bytes", metric_total("pieces").alias("n_tokens"))
