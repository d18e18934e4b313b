"""Text tokenization using a tokenizer file from the `tokenizers` library."""

import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from footfall.llm.rows import (
    WorkerCache,
    pack_row_struct,
    map_rows,
    coerce_text,
    unpack_row_struct,
)
from footfall.llm.text import WordCache, Words

# Token ids are stored as packed little-endian unsigned integers of this many bytes.
ID_BYTES = 4

# Matches the common case: Latin letters with optional trailing punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_UNICODE = {byte: 256 + n for n, byte in enumerate(_UNPRINTABLE)}
# The fast path is only enabled if it produces the same ids as the full tokenizer on this text.
_PROBE_TEXT = " It's  a PROBE,\tof\r\n\nwhite space: 12 3 \v Déjà straße?! sí\f"


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    text_col: str = "text",
    prompt_col: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and `token_ids`: each text's untruncated ids, then `end_id`.

    For instruction data, the ids of `prompt_col` are prepended and the result also has a
    `loss_mask` with one byte per token: 0 for the prompt and 1 for the rest.

    Each input row produces one output row, including duplicates. A null text is treated as empty
    and produces only `end_id`. Empty input returns no rows. The new columns overwrite any `keep`
    columns with the same name.
    """
    encoder = WorkerCache(
        docs.sparkSession, _build_encoder, Path(tokenizer_path).read_bytes()
    )
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_texts(texts: pa.Array) -> list[list[bytes]]:
        return [[ids + end_bytes for ids in encoder.get()(texts)]]

    def tokenize_with_prompts(texts: pa.Array, prompts: pa.Array) -> list[list[bytes]]:
        pairs = list(zip(encoder.get()(prompts), *tokenize_texts(texts)))
        masks = [
            b"\0" * (len(prompt) // ID_BYTES) + b"\1" * (len(response) // ID_BYTES)
            for prompt, response in pairs
        ]
        return [[prompt + response for prompt, response in pairs], masks]

    if prompt_col is None:
        packed_df = pack_row_struct(docs, keep, text=coerce_text(text_col))
        return unpack_row_struct(
            map_rows(packed_df, tokenize_texts, "token_ids binary")
        )
    packed_df = pack_row_struct(
        docs, keep, text=coerce_text(text_col), prompt=coerce_text(prompt_col)
    )
    return unpack_row_struct(
        map_rows(packed_df, tokenize_with_prompts, "token_ids binary, loss_mask binary")
    )


def _build_encoder(vocabulary: bytes) -> Callable[[pa.Array], list[bytes]]:
    """Build a batch text encoder. It encodes word by word if the tokenizer discards whitespace."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(text: str) -> bytes:
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def encode_word(word: bytes) -> bytes:
        """Encode a word. Latin letters only need lowercasing, so they go directly to the model."""
        if not (match := _PLAIN_WORD.fullmatch(word.decode())):
            return encode(word.decode())
        letters = match[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        ids = array("I", [token.id for token in model.tokenize(letters)])
        return ids.tobytes() + encode_punctuation(match[2])

    def encode_by_text(texts: pa.Array) -> list[bytes]:
        return list(map(encode, texts.to_pylist()))

    def encode_by_word(texts: pa.Array) -> list[bytes]:
        ids, counts = cache.encode(Words.between_spaces(texts))
        return [
            text_ids.tobytes() for text_ids in np.split(ids, np.cumsum(counts))[:-1]
        ]

    encode_punctuation = lru_cache(encode)
    cache = WordCache(encode_word)
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if encode_by_word(probe) == encode_by_text(probe)
        else encode_by_text
    )
