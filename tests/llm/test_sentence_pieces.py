import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from footfall.llm import queries
from footfall.llm.sentence_pieces import Segmenter, decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_sample_texts,
    vocabulary_path,
)
from tests.support import assert_same_rows, data_dir, rows_of, table

MODEL_PATH = vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


def test_sample_documents_match_sentencepiece_and_round_trip(spark, library):
    expected = [
        (doc_id, library.encode(text), True)
        for doc_id, text in load_sample_texts("sf0.001").items()
    ]
    actual = queries.document_piece_ids(spark, data_dir("sf0.001"))
    assert_same_rows(actual.drop("n_pieces"), expected)


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, library):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "  two  gaps ", "<s> <0x41>", "a" * 999]
    texts += [random_text(rng, 20_000).replace(" ", "")]
    texts += [" " * n + "x" for n in range(40)]
    texts += ["".join(rng.choices("ab e  =-.\n\t1é梦𓀀", k=40)) for _ in range(300)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded = encode(documents(spark, rows), MODEL_PATH, keep=["doc_id", "piece_ids"])
    assert_same_rows(
        encoded, [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    )
    assert_same_rows(
        decode(encoded, MODEL_PATH), [(doc_id, text or "") for doc_id, text in rows]
    )


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([8 * field_number + 2, len(payload)]) + payload


def piece(text: str, score: float, kind: int) -> bytes:
    return encode_proto_field(
        1,
        encode_proto_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, kind),
    )


def write_modified_model(output_dir: Path, model_type: int, *pieces: bytes) -> str:
    """Copy the sample model, appending pieces and a model type (later protobuf fields override)."""
    path = output_dir / "pieces.model"
    trainer_spec = encode_proto_field(2, bytes([0x18, model_type]))
    # Whitespace scores -1e9, which would swamp all other scores in SentencePiece's float32 sums.
    content = (
        Path(MODEL_PATH)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -99.5))
    )
    path.write_bytes(content + b"".join(pieces) + trainer_spec)
    return str(path)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_reads_model_type_and_user_defined_symbols_from_model_file(
    spark, tmp_path, model_type
):
    symbols = [piece(text, 0, kind=4) for text in ("<turn>", "<turn>>", "qzq")]
    path = write_modified_model(
        tmp_path, model_type, *symbols, piece("qzx", -0.5, kind=1)
    )
    rng = random.Random(0)
    fragments = ["<turn>", ">", "<tu", "qz", "q", "x", " ", "the", "rings", "é"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    actual = [
        ids for _, ids in rows_of(encode(documents(spark, enumerate(texts)), path))
    ]
    # Ignore order for unigram: paths with the same pieces tie (e.g. `qzqzq`), and SentencePiece's
    # choice depends on floating-point rounding.
    normalize = sorted if model_type == 1 else list
    assert list(map(normalize, actual)) == list(map(normalize, expected))


def test_rejects_word_model(spark, tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        encode(documents(spark, []), write_modified_model(tmp_path, 3))


def test_decode_handles_edge_case_ids(spark, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = enumerate(
        [None, [], [1, word_id, 2], [word_id, lead_byte_id], [word_id, None, -1, 2**40]]
    )
    actual = decode(
        table(spark, rows, "doc_id long, piece_ids array<long>"), MODEL_PATH
    )
    assert_same_rows(actual, enumerate([None, "", "word", "word�", "word" + " ⁇ " * 3]))
    assert decode(encode(documents(spark, []), MODEL_PATH), MODEL_PATH).count() == 0


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", min_size=1, max_size=9),
)
def test_unigram_segmentation_maximizes_score(multi_char_scores, text):
    scores = {"a": -3, "b": -4} | multi_char_scores
    paths = [
        [
            text[a:b]
            for a, b in pairwise(
                [0, *(i for i, is_split in enumerate(splits, 1) if is_split), None]
            )
        ]
        for splits in product([False, True], repeat=len(text) - 1)
    ]
    path_scores = {
        tuple(path): sum(scores.get(piece, -999) for piece in path) for path in paths
    }
    assert path_scores[tuple(Segmenter(scores, merges=False).segment(text))] == max(
        path_scores.values()
    )


def test_segment_handles_ties_and_unknown_characters():
    segmenter = Segmenter(
        dict.fromkeys(["a", "b", "c", "ab", "bc"], -1.5), merges=False
    )
    assert segmenter.segment("abc?ab") == ["a", "bc", "?", "ab"]
