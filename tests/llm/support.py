"""Test data helpers for the corpus operators. All texts are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 345",
    "İß Σ ǅ",
    "😀 é é ～",
    "a\0b",
    "<|endoftext|>",
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row id key digest score rank start length offset kept removed spans secrets statistics vector "
    "group n_shingles component_id token_ids sequence_id piece_ids lang_pred n_links slot a.b"
).split()
SYLLABLES = {
    "aa": "ka ri mo tu sen lai po ne vu sha".split(),
    "bb": "ö bry dzi wch ęk fy gx czą ył jd".split(),
    "cc": "жи ло да ны пре ст ов ку ме ша".split(),
}


def random_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, any `extra_schema` columns and `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        table(
            spark,
            rows,
            f"doc_id long, text string{extra_schema and ', '}{extra_schema}",
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def load_sample_rows(scale: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def load_sample_texts(scale: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in load_sample_rows(scale, "documents")}


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
