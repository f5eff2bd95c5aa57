"""Array-backed byte-level BPE vocabulary and pre-tokenization."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shadowsift.llm.arrays import (
    KeyIndex,
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

TEXT_BYTES_PER_BATCH = 8 << 20

_PIECES_PER_STEP = 1 << 14
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + n): byte for n, byte in enumerate(_UNPRINTABLE)
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of file `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextPieces(NamedTuple):
    """Texts split at whitespace into dictionary-encoded pieces.

    Text `t` is the concatenation of `distinct[i]` for each `i` in `numbers[offsets[t]:offsets[t + 1]]`.
    """

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


class PreTokens(NamedTuple):
    """Unmerged `symbols`, delimited into pre-tokens by `offsets` and into pieces by `piece_offsets`."""

    symbols: np.ndarray
    offsets: np.ndarray
    piece_offsets: np.ndarray


def split_into_pieces(texts: pa.Array) -> TextPieces:
    """Split texts before whitespace that follows a visible character, a boundary no pre-token can cross.

    Identical pieces produce identical tokens, so they are deduplicated and encoded once per batch.
    """
    data, offsets = flatten_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] > 0xC2) & (
        data[:-1] < 0xE0
    )  # U+00C0 to U+07FF contains no whitespace.
    is_boundary[3:] |= (data[:-2] > 0xE3) & (
        data[:-2] < 0xF0
    )  # U+4000 to U+FFFF contains no whitespace.
    is_boundary[:-1] &= (data == 0x20) | (data == 0x0A)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = build_binary_array(data, boundaries).dictionary_encode()
    return TextPieces(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class Vocabulary:
    """Tokens and merge rules loaded from a `tokenizers` JSON file.

    Text is preprocessed with the file's own normalizer and pre-tokenizer, because only they have the
    Unicode tables the vocabulary was trained with. Merging and decoding are implemented in this package.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self.merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], dtype=np.int32
        ).reshape(-1, 3)
        _validate_merge_order(self.merges)
        self._ranks = KeyIndex(_pack_pair_keys(self.merges[:, 0], self.merges[:, 1]))

        self._inner_symbols, self._final_symbols = np.zeros(
            (2, 256 + len(_UNPRINTABLE)), np.int32
        )
        for char in _CHAR_TO_BYTE:
            self._inner_symbols[ord(char)], self._final_symbols[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        preprocessor = Tokenizer.from_str(
            json.dumps(spec | {"model": spec["model"] | {"vocab": {}, "merges": []}})
        )
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer

        # Without a decoder, tokens decode to their raw vocabulary strings, separated by spaces.
        self.separator = b"" if spec["decoder"] else b" "
        to_bytes = _token_to_bytes if spec["decoder"] else str.encode
        id_to_bytes = {
            token_id: self.separator + to_bytes(token)
            for token, token_id in (vocab | self._special_ids).items()
        }
        self.token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in `merges`, or `len(merges)` if the pair has no merge rule."""
        indices = self._ranks.find(_pack_pair_keys(left, right))
        return np.where(indices < 0, np.int32(len(self.merges)), indices)

    def pre_tokens(self, pieces: pa.Array) -> Iterator[PreTokens]:
        """Pre-tokenize `pieces` in chunks of a bounded number of pieces. Each special token becomes one symbol."""
        for start in range(0, max(len(pieces), 1), _PIECES_PER_STEP):
            words = []
            special_ids = {}
            piece_word_offsets = [0]
            for piece in pieces.slice(start, _PIECES_PER_STEP).to_pylist():
                for part in self._special.split(piece.decode(errors="replace")):
                    if part in self._special_ids:
                        special_ids[len(words)] = self._special_ids[part]
                        words.append("?")
                    else:
                        normalized = (
                            self._normalizer.normalize_str(part)
                            if self._normalizer is not None
                            else part
                        )
                        words += [
                            word
                            for word, _ in self._pre_tokenizer.pre_tokenize_str(
                                normalized
                            )
                        ]
                piece_word_offsets.append(len(words))

            code_points = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
            offsets = lengths_to_offsets(list(map(len, words)))
            symbols = self._inner_symbols[code_points]
            last_indices = offsets[1:] - 1
            symbols[last_indices] = self._final_symbols[code_points[last_indices]]
            symbols[offsets[list(special_ids)]] = list(special_ids.values())
            yield PreTokens(symbols, offsets, offsets[piece_word_offsets])


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS
    ):
        raise ValueError(
            f"the model must be BPE without {', '.join(_UNSUPPORTED_MODEL_OPTIONS)}"
        )
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        raise ValueError(
            "the pre-tokeniser must end with a byte-level step that adds no prefix space"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("the decoder must be byte-level or absent")
    for token in spec["added_tokens"]:
        if any(token[option] for option in _UNSUPPORTED_TOKEN_OPTIONS) or (
            token["normalized"] and spec["normalizer"]
        ):
            raise ValueError(
                f"the added token {token['content']} must be matched literally"
            )


def _validate_merge_order(merges: np.ndarray) -> None:
    """Check that no merge enables an earlier one, which would make merging in rank order incorrect."""
    ranks = np.arange(len(merges))
    producer_ranks = np.full(merges.max(initial=0) + 1, -1)
    np.maximum.at(producer_ranks, merges[:, 2], ranks)
    if (producer_ranks[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError(
            "every merge must come after the merges that make its two parts"
        )
