"""Encode batches of text into token ids using a ``tokenizers`` vocabulary.

Standard byte-level BPE vocabularies use a fast path that produces identical ids. Their tokens never cross the space
before a word, so each distinct word in a batch is encoded once, with ``tiktoken`` applying the merges. Eligibility is
checked when the vocabulary is loaded; other vocabularies fall back to encoding full texts with ``tokenizers``.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from growthmill.llm.words import SPACE, offsets

ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenizer pattern, and the bytes that map to themselves in vocabulary files.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 lead bytes of every character that the pattern may treat as whitespace.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    ``definition`` is the content of a vocabulary file, and ``ranks`` is the result of :func:`build_byte_ranks` for it.
    """

    def __init__(
        self,
        definition: str,
        ranks: dict[bytes, int] | None,
        special_tokens_as_text: bool = False,
    ) -> None:
        self._definition = definition
        self._special_tokens_as_text = special_tokens_as_text
        self._tokenizer = self._merger = None
        if ranks is None:
            return
        added_tokens = json.loads(definition)["added_tokens"]
        added = {
            tok["content"]: tok["id"]
            for tok in added_tokens
            if not (tok["special"] and special_tokens_as_text)
        }
        self._merger = tiktoken.Encoding(
            "own",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added,
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*WHITESPACE_LEAD_BYTES, *(content.encode()[0] for content in added)]
        ] = False
        vocab = ranks | {
            content.encode(): token_id for content, token_id in added.items()
        }
        self._token_bytes = np.zeros(1 + max(vocab.values()), np.int32)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as little-endian uint32. Nulls are treated as empty strings."""
        texts = texts.fill_null("")
        if self._merger is None:
            return pa.array(
                [self._encode_plainly(text).tobytes() for text in texts.to_pylist()],
                pa.large_binary(),
            )
        data, text_bounds = _to_buffers(texts.cast(pa.large_binary()))
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        # Don't split at a trailing space: the byte after it belongs to the next text.
        is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_bounds).dictionary_encode()
        ids, id_bounds = _to_buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return _to_binary_array(
            ids, id_bounds[np.searchsorted(word_bounds, text_bounds)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks, then split the ids back into words using each token's byte length."""
        data, bounds = _to_buffers(words)
        starts = bounds[:-1]
        second_bytes = data[np.minimum(starts + 1, bounds[1:] - 1)]
        is_chunk_start = (
            (data[starts] != SPACE) | ~self._opens_word[second_bytes] | (starts == 0)
        )
        chunks = _to_binary_array(
            data, np.append(starts[is_chunk_start], len(data))
        ).cast(pa.large_string())
        ids = np.concatenate(
            [np.empty(0, ID_TYPE), *map(self._merge, chunks.to_pylist())], dtype=ID_TYPE
        )
        return _to_binary_array(
            ids,
            ID_TYPE.itemsize * np.searchsorted(offsets(self._token_bytes[ids]), bounds),
        )

    def _merge(self, text: str) -> np.ndarray:
        try:
            return self._merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive spaces.
            return self._encode_plainly(text)

    def _encode_plainly(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._tokenizer.encode_special_tokens = self._special_tokens_as_text
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def build_byte_ranks(definition: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if merging in id order might differ from the vocabulary's merges.

    The two are equivalent if ids increase along the merge list and every token's text encodes to that token.
    """
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_supported = (
        (config["normalizer"], pre_tokenizer.get("type"), model["type"])
        == (None, "ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not (model["dropout"] or model["ignore_merges"])
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(
            _is_plain_added_token(token, config["added_tokens"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        return None
    remapped = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(b): b for b in PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
    ids = {
        token: model["vocab"].get(token)
        for token in (*char_to_byte, *map("".join, model["merges"]))
    }
    merge_ids = list(ids.values())[len(char_to_byte) :]
    if (
        None in ids.values()
        or merge_ids != sorted(merge_ids)
        or any(len(tokenizer.model.tokenize(t)) > 1 for t in ids)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): token_id for token, token_id in ids.items()
    }


def _is_plain_added_token(token: dict, added_tokens: list[dict]) -> bool:
    """Check that an added token matches only its literal text, within one word, and is not a prefix of another."""
    num_matches = sum(
        other["content"].startswith(token["content"]) for other in added_tokens
    )
    return num_matches == 1 and not (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
    )


def _to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the offsets of its values."""
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from data and offsets. This is the inverse of :func:`_to_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
