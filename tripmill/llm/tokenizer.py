"""Batch tokenization with a tiktoken, `tokenizers` or SentencePiece vocabulary.

Each encoder imports its library lazily, so only the one in use has to be installed.
"""

import os
from abc import ABC, abstractmethod
from base64 import b64decode
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from tripmill.llm.arrays import lengths_to_offsets
from tripmill.llm.texts import Texts, build_list_array

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that the rank files expect, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer unbroken runs are encoded in chunks, as BPE merging and regex splitting would not scale.
MAX_RUN_LENGTH = 20_000

# Common names for the end-of-document (EOS) token.
END_TOKENS = ("<|endoftext|>", "<|end_of_text|>", "</s>", "<eos>")


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary file contents, serialized with tasks so executors do not need the file."""

    content: bytes
    ending: str

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a vocabulary file, defaulting to `DEFAULT_VOCABULARY` under `$TOKENIZER_DIR`.

        The file extension determines the format and must be a key of `ENCODERS`.
        """
        file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix not in ENCODERS:
            raise ValueError(
                f"the vocabulary {file} must end in one of {', '.join(ENCODERS)}"
            )
        return cls(file.read_bytes(), file.suffix)

    def encoder(self) -> "Encoder":
        return ENCODERS[self.ending](self.content)


class Encoder(ABC):
    """Base encoder for a vocabulary of `size` tokens. Single-threaded, since a task has one core.

    `end_id` is appended to every document. It is the vocabulary's EOS id, or `size` if it has none.
    """

    def __init__(self, size: int, end_id: int | None = None) -> None:
        self.end_id = size if end_id is None else end_id
        self.id_type = np.dtype(
            "<u2" if max(size - 1, self.end_id) < 1 << 16 else "<u4"
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and text offsets."""
        ids_per_text = self._ids_per_text(texts)
        offsets = ids_per_text.offsets.to_numpy()
        ids = np.insert(ids_per_text.values.to_numpy(), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))

    def _ids_per_text(self, texts: Texts) -> pa.ListArray:
        encoded = [self._ids(text) for text in texts.to_arrow(pa.string()).to_pylist()]
        return pa.array(encoded, pa.list_(pa.from_numpy_dtype(self.id_type)))

    @abstractmethod
    def _ids(self, text: str) -> np.ndarray | list[int]:
        """Encode one text as token ids, treating special tokens as plain text."""


class HuggingFaceEncoder(Encoder):
    """Encoder for a `tokenizers` file. Any configured truncation or padding is disabled."""

    def __init__(self, content: bytes) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        end_ids = [
            token_id
            for token_id, token in added_tokens.items()
            if token.content in END_TOKENS
        ]
        super().__init__(
            max(self.tokenizer.get_vocab().values()) + 1, min(end_ids, default=None)
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=content)
        end_id = self.processor.eos_id()
        super().__init__(self.processor.vocab_size(), end_id if end_id >= 0 else None)

    def _ids(self, text: str) -> list[int]:
        return self.processor.encode(text)


class TiktokenEncoder(Encoder):
    """Byte-level BPE encoder for a tiktoken rank file. Encodes each unique word once per batch."""

    def __init__(self, content: bytes) -> None:
        from tiktoken import Encoding

        entries = (line.rpartition(b" ") for line in content.splitlines() if line)
        ranks = {b64decode(token): int(rank) for token, _, rank in entries}
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.encoding = Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        super().__init__(len(self.token_bytes))

    def _ids_per_text(self, texts: Texts) -> pa.ListArray:
        """Split texts into pieces and encode each distinct piece once.

        No token crosses the boundary between a visible ASCII character and a following space.
        Splitting there yields few distinct pieces, which can be encoded in any order.
        """
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        is_boundary[texts.offsets] = True
        pieces = Texts(data, np.flatnonzero(is_boundary))
        dict_array = pieces.to_arrow().dictionary_encode()
        ids_per_piece = self._encode_each(Texts.of(dict_array.dictionary)).take(
            dict_array.indices
        )
        offsets = ids_per_piece.offsets.to_numpy()[
            np.searchsorted(pieces.offsets, texts.offsets)
        ]
        return build_list_array(offsets, ids_per_piece.values)

    def _encode_each(self, pieces: Texts) -> pa.ListArray:
        """Encode each piece, batching those that are safe to concatenate into a single call."""
        first_bytes = pieces.data[pieces.offsets[:-1]]
        last_bytes = pieces.data[pieces.offsets[1:] - 1]
        is_batchable = (
            (first_bytes == ord(" "))
            & (last_bytes > ord(" "))
            & (last_bytes <= ord("~"))
        )
        is_batchable &= pieces.lengths <= MAX_RUN_LENGTH
        batched = Texts.of(pieces.to_arrow().filter(is_batchable))
        batched_ids = self._ids(batched.data.tobytes().decode())
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[batched_ids]), batched.offsets
        )

        unbatched = pieces.to_arrow(pa.string()).filter(~is_batchable).to_pylist()
        unbatched_ids = [self._ids_in_parts(piece) for piece in unbatched]
        counts = np.append(
            np.diff(offsets), np.array(list(map(len, unbatched_ids)), np.int64)
        )
        all_ids = np.concatenate([batched_ids, *unbatched_ids]).astype(self.id_type)
        original_order = np.argsort(np.argsort(~is_batchable, kind="stable"))
        return build_list_array(lengths_to_offsets(counts), all_ids).take(
            original_order
        )

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def _ids_in_parts(self, text: str) -> np.ndarray:
        starts = range(0, len(text), MAX_RUN_LENGTH)
        return np.concatenate(
            [self._ids(text[start : start + MAX_RUN_LENGTH]) for start in starts]
        )


ENCODERS = {
    ".tiktoken": TiktokenEncoder,
    ".json": HuggingFaceEncoder,
    ".model": SentencePieceEncoder,
}
