"""SentencePiece BPE encoding with vectorized merge rounds, and decoding.

The distinct words of a batch are stored in one flat array of symbols. In each round, a segmented minimum finds every
word's best-ranked pair, leftmost on ties. All of those pairs are merged at once, and the array is compacted to drop
consumed symbols and finished words. This repeats until no mergeable pair remains.
"""

import heapq
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strikesieve.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from strikesieve.llm.batches import ColumnBatch, with_computed_columns
from strikesieve.llm.pieces import SPACE_MARKER, SentencePieceModel

# Each round merges one pair per word, so a word of a million characters would take quadratic time. Words that need
# more rounds than this fall back to a priority queue, which applies the remaining merges in the same order.
_MAX_MERGE_ROUNDS = 96
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(
    documents_df: DataFrame,
    model: SentencePieceModel,
    *,
    text_column: str = "text",
    decoded: bool = False
) -> DataFrame:
    """Add token `ids` matching the sentencepiece library, without BOS or EOS, and optionally their `decoded` text.

    Null and empty texts produce no tokens, and long texts are not truncated. Rows are encoded independently, so
    duplicate rows and empty tables need no special handling. Existing columns pass through unless a result column
    has the same name.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_batch(texts: pa.Array) -> ColumnBatch:
        ids = encoder(texts)
        return [ids, decoder(ids)] if decoded else [ids]

    return with_computed_columns(
        documents_df,
        [text_column],
        encode_batch,
        "ids array<int>" + ", decoded string" * decoded,
    )


def decode(
    df: DataFrame, model: SentencePieceModel, *, ids_column: str = "ids"
) -> DataFrame:
    """Add the `decoded` text. Null lists are treated as empty, and null or out-of-range IDs as the unknown token."""
    decoder = Decoder(model)
    return with_computed_columns(
        df, [ids_column], lambda ids: [decoder(ids)], "decoded string"
    )


class Encoder:
    """BPE encoder. A symbol is a piece ID or, for an out-of-vocabulary character, code point + vocabulary size."""

    def __init__(self, model: SentencePieceModel):
        if model.byte_ids is None:
            raise ValueError("the model must spell unknown characters in bytes")
        self._model = model
        self._byte_ids = np.array(model.byte_ids)
        self._none = len(model.processor)
        symbols = {
            char: self._none + ord(char) for piece in model.ids for char in piece
        } | model.ids
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in model.ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs, self._products = np.array(
            [*sorted(merges.items()), (2**62, self._none)]
        ).T.copy()
        self._letters = {
            ord(piece): piece_id
            for piece, piece_id in model.ids.items()
            if len(piece) == 1
        }
        scores = [*map(model.processor.get_score, range(self._none)), -np.inf]
        self._ranks = np.unique_inverse(np.negative(scores)).inverse_indices

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = self._model.words(texts)
        code_points = np.frombuffer(
            flatten_bytes(words.vocabulary)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        word_ids = parent_indices(
            sizes_to_offsets(pc.utf8_length(words.vocabulary).to_numpy())
        )
        symbols, word_ids = self._spelt_out(
            *self._merged(self._symbol_of[code_points], word_ids)
        )
        offsets = word_ids.searchsorted(np.arange(len(words.vocabulary) + 1))
        return to_list_array(*words.replaced(symbols.astype(np.int32), offsets))

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        symbols = np.arange(0x110000) + self._none
        symbols[list(self._letters)] = list(self._letters.values())
        return symbols

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self._pairs.tolist(),
                zip(self._ranks[self._products].tolist(), self._products.tolist()),
            )
        )

    def _product(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the piece ID produced by merging the symbol at each position with the next one in the same word."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pairs = symbols[positions] << 32 | symbols[next_positions]
        pair_idx = self._pairs.searchsorted(pairs)
        can_merge = (
            (self._pairs[pair_idx] == pairs)
            & (word_ids[next_positions] == word_ids[positions])
            & (next_positions > positions)
        )
        return np.where(can_merge, self._products[pair_idx], self._none)

    def _merged(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        merged_ids = self._product(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        for _ in range(_MAX_MERGE_ROUNDS):
            if not len(symbols):
                break
            offsets = run_offsets(word_ids)
            best_positions = (
                np.minimum.reduceat(
                    self._ranks[merged_ids] << 32 | np.arange(len(word_ids)),
                    offsets[:-1],
                )
                & 0xFFFFFFFF
            )
            can_merge = merged_ids[best_positions] != self._none
            positions = best_positions[can_merge]
            keep_mask = np.repeat(can_merge, np.diff(offsets))
            finished.append((symbols[~keep_mask], word_ids[~keep_mask]))
            symbols[positions], keep_mask[positions + 1] = merged_ids[positions], False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            word_ids = word_ids[keep_idx]
            merged_ids = merged_ids[keep_idx]
            positions = keep_idx.searchsorted(positions)
            stale_positions = np.concatenate([positions[positions > 0] - 1, positions])
            merged_ids[stale_positions] = self._product(
                symbols, word_ids, stale_positions
            )
        for start, end in pairwise(run_offsets(word_ids).tolist()):
            word_symbols = self._merged_by_queue(symbols[start:end].tolist())
            finished.append(
                (np.array(word_symbols), np.full(len(word_symbols), word_ids[start]))
            )
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _merged_by_queue(self, symbols: list[int]) -> list[int]:
        tombstone, symbols = -1, [-1, *symbols, -1]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_merge_candidate(pos: int) -> tuple[int, int, int] | None:
            merge = self._merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            return merge and (merge[0], pos, merge[1])

        queue = sorted(filter(None, map(get_merge_candidate, range(len(symbols) - 1))))
        while queue:
            _, pos, merged_id = best = heapq.heappop(queue)
            if best == get_merge_candidate(pos):
                symbols[pos], symbols[next_pos[pos]] = merged_id, tombstone
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for candidate in filter(
                    None, (get_merge_candidate(prev_pos[pos]), get_merge_candidate(pos))
                ):
                    heapq.heappush(queue, candidate)
        return [symbol for symbol in symbols if symbol != tombstone]

    def _spelt_out(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace each out-of-vocabulary character with the IDs of its UTF-8 bytes."""
        oov_positions = np.flatnonzero(symbols >= self._none)
        sizes = np.ones(len(symbols), np.int64)
        code_points = (symbols[oov_positions] - self._none).astype("<u4")
        sizes[oov_positions] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, sizes)
        ids[
            concat_ranges(sizes_to_offsets(sizes)[oov_positions], sizes[oov_positions])
        ] = self._byte_ids[utf8_bytes]
        return ids, np.repeat(word_ids, sizes)


class Decoder:
    """BPE decoder. Stores each token's bytes in two forms: mid-text, and start-of-text without the dummy prefix space."""

    def __init__(self, model: SentencePieceModel):
        processor = model.processor
        initial_bytes = [
            processor.decode([piece_id]).encode() for piece_id in range(len(processor))
        ]
        for byte, piece_id in enumerate(model.byte_ids or ()):
            initial_bytes[piece_id] = bytes([byte])
        inner_bytes = list(initial_bytes)
        for piece, piece_id in model.ids.items():
            inner_bytes[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
        self._spellings = pa.array(inner_bytes + initial_bytes, pa.large_binary())
        self._unknown = processor.unk_id()
        self._visible = np.array([bool(piece_bytes) for piece_bytes in inner_bytes])

    def __call__(self, id_lists: pa.ListArray) -> list[str]:
        vocab_size = len(self._visible)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= vocab_size)] = self._unknown
        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_positions[visible_positions.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        data, byte_offsets = flatten_bytes(self._spellings.take(ids))
        return [
            _decode_utf8(data[start:end].tobytes())
            for start, end in pairwise(byte_offsets[offsets].tolist())
        ]


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
