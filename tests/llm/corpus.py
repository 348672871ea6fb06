"""Small test corpora with synthetic text generated from random syllables."""

import os
import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.session import create_small_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "su",
    "né",
    "ba",
    "ron",
    "di",
    "fö",
    "pe",
    "shu",
    "wa",
    "gi",
    "ost",
    "ul",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row words lines n_words kept hash node spans ids score dropped a.b".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, unusual characters, duplicate rows and IDs, and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\n \r\n"),
        (9004, "!!! ... ???"),
        (
            9005,
            "İstanbul ΣΟΦΟΣ straße  x y 　 \n東京は晴れ 😀😀 é \x00 \x1c \x85 ▁under <|endoftext|> it's <s>",
        ),
        (9006, "\n".join(generate_text(seed, 40) for seed in range(9100, 9900))),
        (9007, "x" * 5000),
        *[(9008, generate_text(9008, 70))] * 2,
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9010, 55)),
        (None, generate_text(9011, 60)),
        (None, generate_text(9008, 70)),
        (-5, "one"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a documents DataFrame with three partitions and extra columns that collide with internal column names."""
    docs = create_small_df(
        spark, list(rows), f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
