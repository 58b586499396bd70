"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_PIECES = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# tiktoken's regex engine overflows its stack on about a million consecutive spaces.
_LONG_WHITESPACE_LENGTH = 100_000
_HAS_LONG_WHITESPACE = re.compile(rf"(?<!\s)\s{{{_LONG_WHITESPACE_LENGTH}}}").search


class TextEncoder:
    """Encoder matching ``Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids``, without truncation.

    ``tokenizers`` spends most of its time tracking offsets, which are not needed here. Plain byte-level BPE
    tokenizers therefore use ``tiktoken``, which produces the same ids four times as fast.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = _build_tiktoken_encoding(json.loads(self._tokenizer.to_str()))

    def encode(self, text: str) -> np.ndarray:
        if self._merger is None or (
            len(text) >= _LONG_WHITESPACE_LENGTH and _HAS_LONG_WHITESPACE(text)
        ):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
        return self._merger.encode_to_numpy(text, allowed_special="all").astype(
            ID_TYPE, copy=False
        )


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoding, or return None if the tokenizer uses unsupported features."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocabulary = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    merge_ranks = [vocabulary["".join(pair)] for pair in model["merges"]]
    if merge_ranks != sorted(merge_ranks) or len(vocabulary) != 256 + len(merge_ranks):
        return None

    # A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PIECES,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
