"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH

Each stage takes a session, the output of the previous stage, and the data directory. All but the
last return the columns of `documents` and ignore any others. A document that a stage does not
filter or modify passes through unchanged, regardless of its length or of nulls in its id,
language, source and size. Empty input produces empty output.
"""

import sys
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.language_id import LanguageModel
from footfall.llm.packing import assign_chunks_to_sequences
from footfall.llm.queries import SEQUENCE_LIMITS, chunk_documents
from footfall.llm.secret_scan import cut_without_exposing, redact_secrets
from footfall.llm.suffix_dedup import remove_repeats
from footfall.session import apply_defaults, build_session
from footfall.workspace import materialize_step, release

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop those that match no language.

    Null, empty and letterless texts are also dropped. Duplicate rows are kept or dropped together.
    """
    apply_defaults(spark)
    predictions = LanguageModel.fit(docs).predict(docs, keep=COLUMNS)
    return predictions.filter("NOT rejected").select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id among near duplicates.

    Identical rows are reduced to one. A text without words is never treated as a duplicate.
    """
    apply_defaults(spark)
    return drop_near_duplicates(docs.select(*COLUMNS), threshold=0.8, width=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop texts left blank.

    Secrets in modified texts are redacted here, as the next stage might no longer detect them.
    Null and empty texts are unchanged. Duplicate rows count as repeats of each other.
    """
    apply_defaults(spark)
    deduped = remove_repeats(
        docs, 200, whole_characters=True, keep=COLUMNS, cut=cut_without_exposing
    )
    is_changed = size("removed") > 0
    new_text = col("kept").cast("string")
    return _update_changed_text(
        deduped.filter(~is_changed | new_text.rlike(r"\S")), is_changed, new_text
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a redaction marker, preserving all rows and null texts."""
    apply_defaults(spark)
    redacted = redact_secrets(docs, keep=COLUMNS)
    return _update_changed_text(redacted, col("n_redacted") > 0, col("redacted"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its `token_ids`, `sequence_id` and `offset`.

    A null or empty text is encoded as a single end-of-document token.
    """
    apply_defaults(spark)
    return assign_chunks_to_sequences(chunk_documents(docs), SEQUENCE_LIMITS)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result and releasing the previous one."""
    source = docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        if previous is not source:
            release(previous)
    return docs


def _update_changed_text(
    docs: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    values = {"text": new_text, "n_chars": length(new_text)}
    updates = {
        name: when(is_changed, values[name]).otherwise(col(name)) for name in values
    }
    return docs.withColumns(updates).select(*COLUMNS)


if __name__ == "__main__":
    data_dir, output_path = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_path)
