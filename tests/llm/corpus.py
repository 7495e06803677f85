"""Builders for small test corpora. All texts, including low-quality and corrupted ones, are synthetic."""

import random
import re
import zlib

import pyarrow.parquet
from pyspark.sql.functions import lit

from tablegate.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\n lead and trail \n",
    "no\xa0break em\x85next\x1cfile \x00 nul",
    "ÉCOLE école İi ſ K 😀 é 中文",
    "x" * 3000,
    "a a a a a a",
]
# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = "result RESULT_ Score n_words kept found cut copy key version node lane rank run cell shard row".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences that interleave a few stop words with longer random words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vel dor é".split()

    def generate_word(position: int) -> str:
        if position % 3 == 0:
            return rng.choice(["the", "of", "and", "a", "to"])
        return "".join(rng.choices(syllables, k=3)) + (
            "." if position % 14 == 13 else ""
        )

    return " ".join(map(generate_word, range(num_words)))


def generate_low_quality_text(seed: int, num_words: int) -> str:
    add_noise = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
    ][seed % 3]
    return " ".join(map(add_noise, generate_prose(seed, num_words).split()))


def table(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    document_rows = [
        (doc_id, text, None, f"s{(doc_id or 0) % 7}", len(text or ""))
        for doc_id, text in rows
    ]
    return create_local_dataframe(spark, document_rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def create_documents_df(spark, texts, num_partitions: int = 3):
    return table(spark, enumerate(texts), num_partitions)


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in [*COLLIDING_COLUMN_NAMES, "a.b `c"]}
    )


def preserves_clashing_columns(df, replaced: list[str]) -> bool:
    preserved_columns = [
        name
        for name in [*COLLIDING_COLUMN_NAMES, "a.b `c"]
        if name.lower() not in replaced
    ]
    return all(
        row[name] == "mine" for row in df.collect() for name in preserved_columns
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pyarrow.parquet.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def read_stored_texts(data_dir: str) -> dict[int, str | None]:
    return dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))


def collect_by_id(df, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        doc_id: tuple(values) if len(values) > 1 else values[0]
        for doc_id, *values in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
