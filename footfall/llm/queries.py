"""Queries that run each operator on the tables in a data directory.

The directory holds the `documents`, `embeddings`, `labels` and `conversations` tables.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.llm import sentence_pieces
from footfall.llm.conversations import chunk_conversations
from footfall.llm.cross_polytope import find_nearest_neighbours
from footfall.llm.embedding_dedup import find_near_duplicate_vectors
from footfall.llm.jaccard_join import near_duplicate_groups
from footfall.llm.katz import KatzModel
from footfall.llm.language_id import LanguageModel
from footfall.llm.manifest import FIELDS, Manifest, compute_root_from_proof, leaf_digest
from footfall.llm.mixing import Mixture
from footfall.llm.packing import (
    SequenceLimits,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from footfall.llm.periodic_runs import find_runs
from footfall.llm.quality import QualityModel, compute_document_statistics
from footfall.llm.secret_scan import BASE_PATTERNS, KINDS, find_secrets
from footfall.llm.suffix_dedup import remove_repeats
from footfall.llm.tokenizing import tokenize
from footfall.operators.ranking import add_row_number
from footfall.session import apply_defaults
from footfall.workspace import materialize

# Vocabulary files, resolved against `tokenizer_dir` or the TOKENIZER_DIR environment variable.
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=128, loss_tokens=4096)
CONVERSATION_LIMITS = SequenceLimits(tokens=4096, segments=16, loss_tokens=3584)
# Minimum quality score for a document to be classified as good.
QUALITY_SCORE_THRESHOLD = 0.3
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [1, 2, 3]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in the packed training sequences."""
    chunks = chunk_documents(read_table(spark, data_dir, "documents")).drop("token_ids")
    assigned_df = assign_chunks_to_sequences(chunks, SEQUENCE_LIMITS)
    layout_cols = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return assigned_df.select(*layout_cols, "loss_tokens")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversation chunks with their sequence positions and an assistant-only loss mask."""
    turns = read_table(spark, data_dir, "conversations")
    vocabulary_path = _resolve_vocabulary_path(WORD_VOCABULARY)
    chunks = chunk_conversations(
        turns, vocabulary_path, END_OF_DOCUMENT_ID, CONVERSATION_LIMITS
    )
    return assign_chunks_to_sequences(chunks, CONVERSATION_LIMITS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    return LanguageModel.fit(docs.filter("NOT held_out")).predict(
        docs, keep=["doc_id", "held_out"]
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of them.

    `base_score` is the log10 probability under a unigram baseline with add-one smoothing.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    model = KatzModel.train(docs.filter(~held_out), order=3)
    baseline_df = (
        model.score_by_word_counts(docs)
        .select("doc_id", "log10_prob")
        .toDF("id", "base_score")
    )
    return (
        model.score(docs)
        .join(baseline_df, col("doc_id").eqNullSafe(col("id")))
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            col("log10_prob").alias("score"),
            "perplexity",
        )
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a digest of base matches.

    A base pattern's span covers the full match, so for an assignment it includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_full_match(span: Column) -> Column:
        kind_rank = array_position(lit(list(KINDS)), span["kind"]).alias("place")
        end, kind = (span[name].alias(name) for name in ("end", "kind"))
        return struct(span["match_start"].alias("start"), kind_rank, end, kind)

    def format_spans(spans: Column) -> Column:
        spans = sort_array(transform(spans, to_full_match))
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = sentence_pieces.encode(
        docs, _resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir), verify=True
    )
    return encoded_df.withColumn("n_pieces", size("piece_ids").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with five-word shingle Jaccard >= 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.8, width=5
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors among all embeddings for each `vec_id` divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings, linking same-label pairs with cosine similarity >= 0.98."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, 0.98, group_col="label")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 4/5 of the labels."""
    held_out = _is_in_fold(0, of=5)
    stats_df = materialize(
        compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
    )
    scored_df = QualityModel.fit(
        stats_df.join(train_labels.distinct(), "doc_id")
    ).score(stats_df)
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings; return removal counts and a digest of each remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix of up to 3 epochs."""
    mixture = Mixture(read_table(spark, data_dir, "documents"))
    sources_df = add_row_number(mixture.sources, [asc_nulls_last("source")], "place")
    weight = lit(SOURCE_WEIGHTS)[(col("place") - 1) % len(SOURCE_WEIGHTS)]
    return mixture.plan(
        materialize(sources_df.withColumn("weight", weight)), max_epochs=3
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repetitive run, and run and collapsed-text digests.

    Ties for the most repetitive run go to the first one. Its fields are null if there are no runs.
    """

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        is_more_repetitive = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(is_more_repetitive, run).otherwise(best)

    runs_df = find_runs(docs, min_length=24, min_repeats=3, single_spaces=True)
    return runs_df.withColumn(
        "top", aggregate("runs", get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(concat_ws("", transform("runs", format_run)), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def verify_copies(docs: DataFrame, copy_col: str) -> DataFrame:
    """Build the document manifest and verify each text in `copy_col` against the Merkle root."""
    copy_fields = [col(copy_col if name == "text" else name) for name in FIELDS]
    docs = docs.select(*FIELDS, leaf_digest(copy_fields).alias("copy_leaf"))
    proofs_df = Manifest.build(docs, arity=3, keep=["doc_id", "copy_leaf"]).proofs()
    siblings = transform(
        "proof", lambda step: concat_ws("", step["left"], step["right"])
    )
    return proofs_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(concat_ws("", siblings), 256).alias("proof_sha256"),
        compute_root_from_proof(col("copy_leaf"), col("proof")).alias("folded_root"),
    ).withColumn("verified", col("folded_root") == col("root"))


def chunk_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into `token_ids` chunks that fit a sequence, each with its `ids_crc32`."""
    tokenized_df = tokenize(
        docs,
        _resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    chunks = split_into_chunks(tokenized_df, SEQUENCE_LIMITS).withColumnRenamed(
        "example_tokens", "doc_tokens"
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
