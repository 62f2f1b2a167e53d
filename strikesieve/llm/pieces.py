"""SentencePiece model loading. The sentencepiece library is used only to parse models and normalize text."""

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from strikesieve.llm.arrays import to_string_array, flatten_bytes, sorted_unique
from strikesieve.llm.words import TokenizedTexts

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"


@dataclass(frozen=True)
class SentencePieceModel:
    """A serialized SentencePiece model. It is pickled with each task, so only the driver needs the model file."""

    serialized: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a model from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        model = cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in model.ids):
            raise ValueError(
                f"{name} has pieces that span words, which isn't supported"
            )
        return model

    def __getstate__(self) -> dict:
        return {"serialized": self.serialized}

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def ids(self) -> dict[str, int]:
        """Mapping from piece to id, excluding control, unknown, unused and byte pieces."""
        processor = self.processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        return {processor.id_to_piece(piece_id): piece_id for piece_id in regular_ids}

    @property
    def scores(self) -> dict[str, float]:
        return {
            piece: self.processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }

    @property
    def byte_ids(self) -> list[int] | None:
        """The piece id of each byte value, or None if the model doesn't use byte fallback."""
        ids = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self.processor.is_byte, ids)) else None

    def words(self, texts: pa.Array) -> TokenizedTexts:
        """Normalize texts and split them before each run of spaces. No piece crosses these boundaries."""
        data, offsets = flatten_bytes(
            pa.array(
                map(self.processor.normalize, texts.to_pylist()), pa.large_string()
            )
        )
        first_byte, second_byte, third_byte = SPACE_MARKER.encode()
        space_positions = np.flatnonzero(data == first_byte)
        space_positions = space_positions[
            (data[space_positions + 1] == second_byte)
            & (data[space_positions + 2] == third_byte)
        ]
        word_offsets = sorted_unique(
            np.concatenate(
                [space_positions[np.diff(space_positions, prepend=-4) != 3], offsets]
            )
        )
        encoded = to_string_array(data, word_offsets).dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_offsets.searchsorted(offsets),
        )
