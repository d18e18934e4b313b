"""Convert conversations to instruction-tuning examples, with loss only on the responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from footfall.llm.exchange import materialize_and_clean_shuffle
from footfall.llm.packing import SequenceLimits, split_into_chunks
from footfall.llm.tokenizing import ID_BYTES, tokenize
from footfall.operators.ranking import add_group_row_number


def chunk_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    speaker: str = "assistant",
) -> DataFrame:
    """Convert `conv_id, turn, role, text` rows to `split_into_chunks` chunks with a `loss_mask`.

    Each turn is encoded as its role, a colon, its text and `end_id`. Only the text and end token of
    the `speaker`'s turns contribute to the loss. A conversation is split only if it exceeds the
    limits. Long conversations are never collected in a single task, so they may have any number of
    turns of any length.

    Turns are ordered by turn number, nulls first, with ties broken by role and content. Duplicate
    rows count as separate turns, a null role or text is treated as empty, and rows with a null id
    form one conversation. Other columns are ignored, and empty input produces no chunks.
    """
    role_prefix = concat_ws("", "role", lit(":")).alias("opening")
    prefixed_turns = turns.select(
        struct("conv_id").alias("talk"), "turn", "role", "text", role_prefix
    )
    passthrough_cols = ["talk", "turn", "role"]
    tokens = tokenize(
        prefixed_turns,
        tokenizer_path,
        end_id,
        prompt_col="opening",
        keep=passthrough_cols,
    )
    n_tokens = octet_length("loss_mask")
    mask = when(col("role") == speaker, col("loss_mask"))
    mask = mask.otherwise(rpad(lit(b""), n_tokens, lit(b"\0")))
    derived_cols = {
        "loss_mask": mask,
        "size": n_tokens,
        "no": monotonically_increasing_id(),
    }
    tokens = materialize_and_clean_shuffle(
        tokens.withColumns(derived_cols | {"digest": xxhash64("token_ids")})
    )
    order_cols = ["turn", "role", "digest", "no"]
    numbered_turns = add_group_row_number(
        tokens, ["talk"], order_cols, "place", {"end": "size"}
    )

    # Split each turn into one segment per block of `limits.tokens` token ids that it overlaps.
    turn_start = col("end") - col("size")
    block_start = col("stretch")
    block_starts = sequence(
        turn_start - turn_start % limits.tokens, col("end") - 1, lit(limits.tokens)
    )
    offset = greatest(block_start - turn_start, lit(0)).cast("int")
    length = (block_start + limits.tokens - turn_start - offset).cast("int")
    segment = struct(
        "place",
        substring("token_ids", offset * ID_BYTES + 1, length * ID_BYTES).alias(
            "token_ids"
        ),
        substring("loss_mask", offset + 1, length).alias("loss_mask"),
    )
    examples = (
        numbered_turns.withColumn("stretch", explode(block_starts))
        .groupBy(struct("talk.conv_id", "stretch").alias("id"))
        .agg(sort_array(collect_list(segment)).alias("shares"))
        .select(
            "id", _concat_binary_field("token_ids"), _concat_binary_field("loss_mask")
        )
    )
    chunks = split_into_chunks(examples, limits, "id", mask_col="loss_mask")
    chunk_start = (col("id.stretch") + col("start")).alias("start")
    return chunks.select(
        "id.conv_id", chunk_start, "length", "loss_tokens", "token_ids", "loss_mask"
    )


def _concat_binary_field(name: str) -> Column:
    return aggregate(f"shares.{name}", lit(b""), lambda acc, x: concat(acc, x)).alias(
        name
    )
