"""Tests for conversation packing. All chat turns are synthetic."""

import random
from collections import defaultdict

from footfall.llm import queries
from footfall.llm.packing import assemble_sequences
from tests.llm.support import random_text, with_conflicting_columns
from tests.llm.test_packing import encode_token_ids
from tests.support import table


def run_packed_conversations(spark, folder, turns):
    df = table(spark, turns, "conv_id long, turn long, role string, text string")
    with_conflicting_columns(df).write.parquet(str(folder / "conversations.parquet"))
    return queries.packed_conversations(spark, str(folder))


def test_packing_preserves_turn_order_and_applies_loss_only_to_assistant_tokens(
    spark, tmp_path
):
    rng = random.Random(0)
    roles = ["user", "assistant"]
    turn_counts = [rng.randint(1, 6) for _ in range(60)] + [400]
    turns = [
        (c, t, roles[t % 2], random_text(rng, 15))
        for c, n in enumerate(turn_counts)
        for t in range(n)
    ]
    turns += [
        (None, None, None, "who"),
        (None, 0, "assistant", None),
        (None, 0, "user", ""),
    ]
    turns += [(99, 0, "assistant", random_text(rng, 5000))] * 2
    expected = defaultdict(lambda: [b"", b""])
    role_prefixes = encode_token_ids(f"{t[2] or ''}:" for t in turns)
    texts = encode_token_ids(t[3] for t in turns)
    for (conv_id, _, role, _), role_prefix, text in zip(turns, role_prefixes, texts):
        loss_flag = bytes([role == "assistant"])
        expected[conv_id][0] += role_prefix[:-4] + text
        expected[conv_id][1] += b"\0" * (len(role_prefix) // 4 - 1) + loss_flag * (
            len(text) // 4
        )

    pieces = run_packed_conversations(spark, tmp_path, rng.sample(turns, len(turns)))
    actual = defaultdict(lambda: [b"", b""])
    for piece in pieces.orderBy("start").collect():
        ids, mask = actual[piece.conv_id]
        assert (piece.start, piece.loss_tokens) == (len(mask), sum(piece.loss_mask))
        assert piece.start == 0 or piece.conv_id >= 60
        actual[piece.conv_id] = [ids + piece.token_ids, mask + piece.loss_mask]
    assert actual == expected
    exceeds_limits = (
        "n_tokens > 4096 OR loss_tokens > 3584 OR size(segment_lengths) > 16"
    )
    assert (
        assemble_sequences(pieces, queries.CONVERSATION_LIMITS)
        .filter(exceeds_limits)
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_packed_conversations(spark, tmp_path, []).count() == 0
