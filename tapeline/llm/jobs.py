"""Built-in corpus jobs. Each takes a Spark session and a folder of input tables.

The folder contains `documents.parquet` (`doc_id`, `text`, `source`), `embeddings.parquet`
(`vec_id`, `embedding`) and `pages.parquet` (`page_id`, `url`, `html`). A job reads only the table
it needs. Vocabulary files are loaded from `tokenizer_dir`, which defaults to TOKENIZER_DIR.
Files are written to `output_dir`, a new folder that defaults to one under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower

from tapeline.llm.language_model import score_texts
from tapeline.llm.licenses import scan_licenses
from tapeline.llm.mixing import Mixture
from tapeline.llm.near_duplicates import duplicate_groups
from tapeline.llm.neighbours import ForestIndex
from tapeline.llm.packing import split_documents, pack_pieces
from tapeline.llm.quality import score_quality
from tapeline.llm.token_counts import count_tokens
from tapeline.llm.token_store import TokenStore
from tapeline.llm.tokenizing import tokenizer_path
from tapeline.llm.warc import read_archives, write_archives
from tapeline.storage import resolve_job_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = _read(spark, data_dir, "embeddings")
    return ForestIndex(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % 100 == 0), neighbours=10
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hidden Markov language model on four of five folds and score all documents."""
    fold = crc32(col("doc_id").cast("string")) % 5
    return score_texts(_read(spark, data_dir, "documents"), held_out=fold == 1)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, deduplicating payloads, and read the records back."""
    folder = resolve_job_folder(spark, output_dir).path
    write_archives(_read(spark, data_dir, "pages"), folder)
    digest = lower(F.hex("payload_digest")).alias("payload_digest")
    records_df = read_archives(spark, folder)
    return records_df.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    vocab_path = tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    counts_df = count_tokens(_read(spark, data_dir, "documents"), vocab_path)
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each chunk."""
    return packing_plan(_read(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute `packed_sequences` for `docs`, replacing each chunk's token ids with a checksum."""
    vocab_path = tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    chunks_df = split_documents(docs, vocab_path, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(_checksum_ids(chunks_df), SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter decision."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = score_quality(_read(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling decisions, with source weights cycling through 5, 2 and 1."""
    return Mixture(
        _read(spark, data_dir, "documents"), SOURCE_WEIGHTS, MAX_EPOCHS
    ).decisions()


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store the documents' tokens as wavelet matrices and read the documents back."""
    docs = _read(spark, data_dir, "documents")
    folder = resolve_job_folder(spark, output_dir).path
    store = TokenStore.write(
        docs, folder, tokenizer_path(WORD_VOCABULARY, tokenizer_dir), END_ID
    )
    return _checksum_ids(store.documents())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return duplicate_groups(_read(spark, data_dir, "documents")).drop("digest")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license statements and rights reservations in documents."""
    return scan_licenses(_read(spark, data_dir, "documents"))


ALL = (
    quality_verdicts,
    near_duplicate_groups,
    license_findings,
    language_model_scores,
    source_mixture,
    token_counts,
    packed_sequences,
    token_store_round_trip,
    warc_round_trip,
    nearest_neighbours,
)


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _checksum_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
