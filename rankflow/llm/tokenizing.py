"""Fast encoding with a byte-level BPE tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from rankflow.llm.blocks import SPACE, binary_array, lengths_to_offsets

# The byte-level pre-tokenizer's split pattern. Consuming whitespace 100 characters at a time gives
# the same matches, but keeps very long runs from overflowing the regex backtracking stack.
_WHITESPACE_PATTERN = r"(?:\s{100}(?=\s\s))*\s+(?!\S)|\s+"
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
    + _WHITESPACE_PATTERN
)


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, much faster.

    Each distinct word in a block of texts is encoded once, by tiktoken with the file's vocabulary.
    """

    encoding: tiktoken.Encoding
    token_bytes: np.ndarray
    separator: bytes

    @classmethod
    def from_file(cls, path: str) -> ByteLevelTokenizer:
        """Load the tokenizer file on the driver; executors do not need a copy."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{path} is no plain byte-level BPE with ids in the order of merging"
            )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        byte_decoder = _bytes_by_character()
        ranks = {
            bytes(map(byte_decoder.get, token)): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        encoding = tiktoken.Encoding(
            Path(path).name,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        vocab = ranks | {token.encode(): rank for token, rank in special_tokens.items()}
        token_bytes = np.zeros(encoding.n_vocab, np.int32)
        token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        return cls(encoding, token_bytes, next(iter(special_tokens)).encode())

    def encode(self, texts: list[bytes], eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs, with ``eos_id`` after each text, and the text offsets."""
        joined = self.separator.join([*texts, b""])
        words = binary_array(joined, _word_offsets(joined)).dictionary_encode()
        ids = (
            self._encode_words(words.dictionary)
            .take(words.indices)
            .flatten()
            .to_numpy()
            .copy()
        )
        byte_offsets = lengths_to_offsets(
            [len(text) + len(self.separator) for text in texts]
        )
        offsets = self._token_offsets(ids, byte_offsets)
        ids[offsets[1:] - 1] = eos_id
        return ids, offsets

    def _encode_words(self, words: pa.Array) -> pa.Array:
        _, offsets, data = words.buffers()
        byte_offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
        text = str(data[: byte_offsets[-1]], "utf-8")
        ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        return pa.LargeListArray.from_arrays(
            self._token_offsets(ids, byte_offsets), ids
        )

    def _token_offsets(self, ids: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum(self.token_bytes[ids]), byte_offsets, "right")


def _word_offsets(text: bytes) -> np.ndarray:
    """Return split offsets that no token crosses: before spaces known to follow non-whitespace.

    This holds after visible ASCII characters and after two-byte characters from U+00C0 onwards.
    """
    data = np.frombuffer(text, np.uint8)
    spaces = np.flatnonzero(data[2:] == SPACE) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    is_boundary = (prev_byte > SPACE) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    return np.concatenate([[0], spaces[is_boundary], [len(data)]])


def _bytes_by_character() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    The tokenizer file stores visible bytes as themselves and the rest as code points from U+0100.
    """
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (
        spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merged_ids == sorted(merged_ids)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and bool(added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
