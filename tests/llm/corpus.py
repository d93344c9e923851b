"""Small test corpora. All texts are synthetic, and the malformed ones are intentional."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    row size count n_words n_tokens digest component_id node pool draw signals kept target epochs
    repetitions start offset shingles words template held_out response payload stays _salt a.b
""".split()

_STOP_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba de ki lo mu na pe ri so tu va zé".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def generate_text(
    seed: int, num_words: int, syllables=_SYLLABLES, stop_words=_STOP_WORDS
) -> str:
    """Generate `num_words` random words, grouped into sentences and lines."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stop_words) if rng.random() < 0.3 else word
        separator = {9: ". ", 19: ".\n"}.get(i % 20, " ")
        words.append((word.capitalize() if i % 10 == 0 else word) + separator)
    return "".join(words).strip()


def make_edge_case_rows() -> list[tuple]:
    """Build `(doc_id, text, source)` rows with nulls, duplicates, extreme IDs and unusual text."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two  WORDS\n",
        "It's 12,345.60$ -- they'll say: \"don't\"!\n\nNext\r\nline.\n  indented   ",
        "a <|endoftext|>b  <|endoftext|><|startoftext|> <|endoftext",
        "no break   thin  　 wide\u0085 \x1c\x1f\x00 end",
        "İSTANBUL ΟΔΟΣ Straße é 日本語のテキスト。 🙂🙂 \U0001fae8",
        "x" * 5000,
        "again and again " * 400,
        "same line\nother line\nsame line\n \n \nsame line",
        generate_text(1, 30_000),
        *(generate_text(seed, 20 + 37 * seed) for seed in range(2, 12)),
    ]
    sources = ["web", None, "", "Web", "books"]
    rows = [(7 * i - 20, text, sources[i % 5]) for i, text in enumerate(texts)]
    null_id_rows = [(None, generate_text(20, 60), "web"), (None, None, None)]
    extreme_id_rows = [
        (2**63 - 1, generate_text(21, 70), "web"),
        (-(2**63), generate_text(22, 70), "web"),
    ]
    duplicate_id_rows = [
        rows[-1],
        rows[-1],
        (rows[-2][0], "same id, other text", "web"),
    ]
    return [*rows, *duplicate_id_rows, *null_id_rows, *extreme_id_rows]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with `CONFLICTING_COLUMNS`. Rows may omit `source`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as sorted tuples, nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
