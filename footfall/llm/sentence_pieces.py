"""Encode texts to SentencePiece ids and decode ids back to text.

An Aho-Corasick automaton over the vocabulary scans each text once. At each position, its output
links list the pieces ending there, and each one relaxes that position's best score (Viterbi).

In a unigram model, a path's score is the sum of its piece scores. BPE is defined by merges instead,
but its result is the only path in which every adjacent pair of pieces re-encodes to the same pair
(Berglund and van der Merwe 2023). Other transitions are rejected, so the ids match standard BPE.
"""

import math
import re
from array import array
from collections import deque
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import changes, segment_indices, segment_sums, to_list_array
from footfall.llm.piece_file import ModelSpec, read_model_spec
from footfall.llm.rows import (
    WorkerCache,
    pack_row_struct,
    column,
    map_rows,
    coerce_text,
    unpack_row_struct,
)
from footfall.llm.text import WordCache, Words, text_bytes

SPACE = "▁"
# Maximum number of BPE pair compatibility results cached per worker.
PAIR_CACHE_SIZE = 500_000
# Score of a user-defined symbol in a unigram model. Overrides the score in the model file.
SYMBOL_SCORE = -0.1

_ROOT = 0


def encode(
    docs: DataFrame,
    model_path: str,
    verify: bool = False,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and each text's `piece_ids`, replacing any column of that name.

    With `verify`, the ids are also decoded, and `round_trip` indicates whether the result equals
    the input. It is false where the model's normalisation is lossy, such as for a literal U+2581.

    Returns one row per input row, including duplicates, and never truncates. Null or empty texts
    have no ids. Out-of-vocabulary characters use byte fallback if the model has byte pieces;
    otherwise each run of them becomes one unknown piece. Ties go to the path with the longer last
    piece. Empty input returns no rows. The model type is read from the file and must be unigram
    or BPE; any other raises an error. BPE never merges a user-defined symbol.
    """
    model = _load(docs, model_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.get().encode(texts)
        return [ids, pc.equal(model.get().decode(ids), texts)] if verify else [ids]

    schema = "piece_ids array<int>" + (", round_trip boolean" if verify else "")
    return unpack_row_struct(
        map_rows(
            pack_row_struct(docs, keep, text=coerce_text(text_col)),
            encode_batch,
            schema,
        )
    )


def decode(
    encoded_df: DataFrame,
    model_path: str,
    ids_col: str = "piece_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the decoded `text`, replacing any column of that name.

    A null list decodes to null. Control pieces are dropped, null or out-of-range ids are treated
    as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    model = _load(encoded_df, model_path)
    packed_df = pack_row_struct(
        encoded_df, keep, ids=column(ids_col).cast("array<long>")
    )
    return unpack_row_struct(
        map_rows(packed_df, lambda ids: [model.get().decode(ids)], "text string")
    )


class Segmenter:
    """Segments strings into the pieces in `scores`. With `merges`, the scores rank BPE merges."""

    def __init__(self, scores: dict[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._may_follow: dict[int, bool] = {}
        self._unknown_score = -1.0 if merges else min(scores.values(), default=0) - 10

        self._spelling, self._children = [""], [{}]
        for piece in scores:
            state = _ROOT
            for character in piece:
                parent = state
                state = self._children[parent].setdefault(
                    character, len(self._children)
                )
                if state == len(self._children):
                    self._spelling.append(self._spelling[parent] + character)
                    self._children.append({})

        # A state's failure link is its longest proper suffix in the trie. Its output is a linked
        # list of the pieces it ends with, longest first, as (state, length, score, next) tuples.
        self._failure = [_ROOT] * len(self._children)
        self._output: list[tuple | None] = [None] * len(self._children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, state in self._children[parent].items():
                if parent != _ROOT:
                    self._failure[state] = self._advance(
                        self._failure[parent], character
                    )
                piece = self._spelling[state]
                link = self._output[self._failure[state]]
                if piece in scores:
                    link = (state, len(piece), -1.0 if merges else scores[piece], link)
                self._output[state] = link
                queue.append(state)

    def segment(self, text: str) -> list[str]:
        """Return the pieces on the best path. Out-of-vocabulary characters are emitted singly."""
        children = self._children
        output = self._output
        pair_cache = self._may_follow
        merges, n_states = self._merges, len(children)
        path_scores, last_pieces = [0.0], [_ROOT]
        state = _ROOT
        for end, character in enumerate(text, 1):
            state = children[state].get(character) or self._advance(state, character)
            best_score, best_piece = -math.inf, _ROOT
            link = output[state]
            while link:
                piece, length, score, link = link
                score += path_scores[end - length]
                if score <= best_score:
                    continue
                if merges:
                    pair_key = last_pieces[end - length] * n_states + piece
                    if (is_compatible := pair_cache.get(pair_key)) is None:
                        is_compatible = self._judge(pair_key)
                    if not is_compatible:
                        continue
                best_score, best_piece = score, piece
            path_scores.append(
                best_score if best_piece else path_scores[-1] + self._unknown_score
            )
            last_pieces.append(best_piece)

        pieces, end = [], len(text)
        while end:
            pieces.append(self._spelling[last_pieces[end]] or text[end - 1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def _advance(self, state: int, character: str) -> int:
        while state and character not in self._children[state]:
            state = self._failure[state]
        return self._children[state].get(character, _ROOT)

    def _judge(self, pair_key: int) -> bool:
        """Check and cache whether BPE (best merge first, leftmost on ties) reproduces a pair."""
        pieces = [
            self._spelling[state]
            for state in divmod(pair_key, len(self._children))
            if state
        ]
        parts = list("".join(pieces))
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(self._may_follow) >= PAIR_CACHE_SIZE:
            self._may_follow.clear()
        self._may_follow[pair_key] = parts == pieces
        return parts == pieces


class _SentencePieceModel:
    """A loaded model. Uses the `sentencepiece` library only for vocabulary and normalisation."""

    def __init__(self, spec: ModelSpec, content: bytes):
        processor = SentencePieceProcessor(model_proto=content)
        self._normalise = processor.normalize
        self._unknown = processor.unk_id()
        self._has_prefix = processor.normalize("a").startswith(SPACE)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                if not processor.is_unused(piece_id):
                    self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces)

        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._split_at_symbols = lambda word: [word]
        if not spec.merges:
            scores |= dict.fromkeys(spec.symbols, SYMBOL_SCORE)
        elif spec.symbols:
            longest_first = map(re.escape, sorted(spec.symbols, key=len, reverse=True))
            self._split_at_symbols = re.compile(f"({'|'.join(longest_first)})").split
        self._segmenter = Segmenter(scores, spec.merges)
        self._words = WordCache(self._encode_word)
        # Lookup table of whether two adjacent bytes can belong to the same character or piece.
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True
        for pair in {pair for piece in scores for pair in pairwise(piece.encode())}:
            self._may_join[pair] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries no piece can span, and segment each distinct word once."""
        normalised = [self._normalise(text) for text in texts.to_pylist()]
        data, bounds = text_bytes(pa.array([*normalised, " " * 8]))
        bounds = bounds[:-1]
        is_start = np.append(True, ~self._may_join[data[:-1], data[1:]])[
            : bounds[-1] + 1
        ]
        is_start[bounds] = True
        word_bounds = np.flatnonzero(is_start)
        words = Words(
            data,
            word_bounds[:-1],
            np.diff(word_bounds),
            np.diff(np.searchsorted(word_bounds, bounds)),
        )
        ids, counts = self._words.encode(words)
        if not self._byte_ids:
            keep_mask = (ids != self._unknown) | changes(ids, segment_indices(counts))
            ids = ids[keep_mask]
            counts = segment_sums(keep_mask.astype(np.int64), counts)
        return to_list_array(ids.view(np.int32), counts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        surfaces = to_list_array(
            self._surfaces.take(ids), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        prefix = b" " if self._has_prefix else b""
        texts = pc.binary_join(surfaces, b"").to_pylist()
        texts = [text.removeprefix(prefix).decode(errors="replace") for text in texts]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def _encode_word(self, word: bytes) -> bytes:
        ids, pieces = array("i"), []
        for i, part in enumerate(self._split_at_symbols(word.decode())):
            pieces += [part] if i % 2 else self._segmenter.segment(part)
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._unknown)
        return ids.tobytes()


def _load(df: DataFrame, model_path: str) -> WorkerCache[_SentencePieceModel]:
    content = Path(model_path).read_bytes()
    return WorkerCache(
        df.sparkSession, partial(_SentencePieceModel, read_model_spec(content)), content
    )
