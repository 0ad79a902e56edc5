"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailflow.llm.tokenizer import vocabulary_path

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc row_key key holder ids start length offset lane fingerprint component_id size first stays "
    "rank_no dropped n_lines n_dropped n_words failures kept n_tokens payload content original "
    "code draw shard rank score _word _bits _route a.b"
).split()
SYLLABLES = "ka lo mi tra sen pu é ör the ing qu zy".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


FOOTER = "This footer is repeated at the end of many documents."
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c "),
    (4, "one"),
    (5, "Two Words"),
    (None, generate_text(1, 60)),
    (None, f"{generate_text(2, 40)}\n{FOOTER}"),
    (None, None),
    (6, f"{generate_text(3, 300)}\n{FOOTER}"),
    (6, f"{generate_text(3, 300)}\n{FOOTER}"),
    (6, generate_text(4, 50)),
    (-(2**63), f"  {FOOTER.upper()}\r\n{generate_text(5, 30)}\n\n{FOOTER}\n"),
    (2**63 - 1, f"{generate_text(6, 30)}\n{FOOTER}"),
    (7, FOOTER),
    (
        8,
        f"{generate_text(3, 300)}\n{FOOTER}".upper()
        .replace("É", "é")
        .replace("Ö", "ö"),
    ),
    (
        9,
        "it's <|endoftext|>\n <|startoftext|>x  \xa0y\x1c ΟΔΟΣ İi e\N{COMBINING ACUTE ACCENT} 12",
    ),
    (10, "日本語のテキスト🙂" * 300),
    (11, "x" * 20_000),
    (12, "\n".join(generate_text(seed, 100) for seed in range(100, 400))),
    (13, "again and " * 2_000),
    (14, "nul\x00 inside # * $ % & | < >"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def make_docs_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding ``n_chars`` and conflicting columns."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).repartition(partitions)
    return with_conflicting_columns(
        docs_df.withColumn("n_chars", F.length("text").cast("bigint"))
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def library_ids(name: str, text: str | None) -> tuple[int, ...]:
    return tuple(
        library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def unpack_token_ids(packed_ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())


def compute_crc32(token_ids: tuple[int, ...]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
