"""Batch tokenization that is several times faster than encoding each text separately.

A byte-level BPE tokenizer never merges across certain boundaries, such as a letter followed by a space. Texts are
split at these boundaries, each distinct fragment is encoded once, and the token ids are concatenated. The result
matches the tokenizer's output exactly. For other tokenizer types, texts are encoded without splitting.
"""

import re
import string
import struct
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

_SPACE = 1
_LINE_BREAK = 2
_ALPHANUMERIC = 4
_PUNCTUATION = 8
_BLANK = _SPACE | _LINE_BREAK
_VISIBLE = _ALPHANUMERIC | _PUNCTUATION
_CHAR_CLASSES = {
    _SPACE: " ",
    _LINE_BREAK: "\n",
    _ALPHANUMERIC: string.ascii_letters + string.digits,
    _PUNCTUATION: string.punctuation,
}
_BYTE_CLASS_FLAGS = bytes(
    sum(flag for flag, chars in _CHAR_CLASSES.items() if chr(byte) in chars)
    for byte in range(256)
)

# Byte-level alphabet: printable bytes map to themselves, and the rest map to characters starting at U+0100.
_UNPRINTABLE = bytes(
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
)
_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# Matches a UTF-8 encoded word of Latin-1 letters, which the byte-level regex never splits.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")

# Splitting texts uses about twenty times their size in memory.
_BYTES_PER_BATCH = 1 << 20
_CACHE_BYTES, _CACHE_FRAGMENTS = 24 << 20, 1 << 20


class _FragmentCache:
    """Fixed-size cache of packed token ids by fragment, populated on demand and cleared when full.

    Each worker holds its own cache outside the executor heap. Python objects would use four times the memory,
    so fragments and their ids are interleaved in one buffer. A fragment's checksum selects a slot, which holds
    the index of the last fragment stored in it. Unused slots point to the first entry, an empty fragment.
    """

    def __init__(self, tokenizer: Tokenizer, is_byte_level: bool):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._is_byte_level = is_byte_level
        self._content = np.zeros(_CACHE_BYTES, np.uint8)
        self._offsets = np.zeros(2 * _CACHE_FRAGMENTS + 1, np.int32)
        self._places = np.zeros(2 * _CACHE_FRAGMENTS, np.int32)
        self._count = 2

    def ids(self, fragments: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids for each fragment. ``fragments`` must be distinct."""
        keys = fragments.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(crc32, keys), np.int64, len(keys)) % len(self._places)
        entries = _binary_array(self._offsets[: self._count + 1], self._content)
        indices = self._places[slots]
        is_miss = pc.not_equal(entries.take(indices), fragments).to_numpy(
            zero_copy_only=False
        )
        encoded = list(map(self._encode, keys[is_miss]))
        ids = pc.replace_with_mask(
            entries.take(indices + 1), is_miss, pa.array(encoded, pa.binary())
        )
        self._store(
            slots[is_miss],
            list(chain.from_iterable(zip(keys[is_miss], encoded, strict=True))),
        )
        return ids

    def _encode(self, fragment: bytes) -> bytes:
        if self._is_byte_level and _PLAIN_WORD.fullmatch(fragment):
            ids = [
                token.id
                for token in self._merge(
                    fragment.decode("latin-1").translate(_ALPHABET)
                )
            ]
        else:
            ids = self._tokenizer.encode(
                fragment.decode(errors="replace"), add_special_tokens=False
            ).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _store(self, slots: np.ndarray, values: list[bytes]) -> None:
        """Cache a fragment and its token ids for each slot. ``values`` interleaves fragments and ids."""
        offsets = np.cumsum([0, *map(len, values)])
        if not self._has_room(len(values), offsets[-1]):
            self._places[:], self._count = 0, 2
        if self._has_room(len(values), offsets[-1]):
            start, self._count = self._count, self._count + len(values)
            offsets += self._offsets[start]
            self._content[offsets[0] : offsets[-1]] = np.frombuffer(
                b"".join(values), np.uint8
            )
            self._offsets[start : self._count + 1] = offsets
            self._places[slots] = np.arange(start, self._count, 2)

    def _has_room(self, values: int, size: int) -> bool:
        return self._count + values < len(self._offsets) and self._offsets[
            self._count
        ] + size <= len(self._content)


class Encoder:
    """Encodes texts with a tokenizer loaded from the JSON ``definition``, without adding special tokens."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._can_cut = tokenizer.normalizer is None and _uses_byte_level_splitting(
            tokenizer
        )
        self._fragments = _FragmentCache(tokenizer, self._can_cut)

    def encode(self, texts: pa.BinaryArray) -> Iterator[bytes]:
        """Yield the token ids of each UTF-8 text, packed as little-endian uint32 values."""
        end_offsets = pc.binary_length(texts).to_numpy().cumsum()
        batch_starts = np.flatnonzero(
            np.diff(end_offsets // _BYTES_PER_BATCH, prepend=-1)
        )
        for start, count in zip(
            batch_starts, np.diff(batch_starts, append=len(texts)), strict=True
        ):
            fragments = self._cut(texts.slice(start, count))
            dict_encoded = fragments.values.dictionary_encode()
            ids = self._fragments.ids(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            yield from pc.binary_join(
                pa.ListArray.from_arrays(fragments.offsets, ids), b""
            ).to_pylist()

    def _cut(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Split each text into fragments that can be encoded independently."""
        content = b"".join(texts.to_pylist())
        text_offsets = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
        is_boundary = (
            _find_safe_boundaries(content, text_offsets)
            if self._can_cut
            else np.zeros(len(content) + 1, bool)
        )
        for token in self._added_tokens:
            if token.encode() in content:
                for i in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[text_offsets[i] : text_offsets[i + 1]] = False
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        fragments = _binary_array(fragment_offsets, content)
        return pa.ListArray.from_arrays(
            np.searchsorted(fragment_offsets, text_offsets).astype(np.int32), fragments
        )


def _binary_array(offsets: np.ndarray, content: bytes | np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array over ``content``, split at ``offsets``."""
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )


def _uses_byte_level_splitting(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    return (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )


def _find_safe_boundaries(content: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Mark where the byte-level regex is guaranteed to start a match, in texts delimited by ``text_offsets``."""
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASS_FLAGS), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    precedes_word = (current_class & _BLANK > 0) & (next_class & _VISIBLE > 0)
    precedes_word[
        text_offsets[(text_offsets > 0) & (text_offsets < len(content))] - 1
    ] = False
    is_boundary[1:-1] = (
        ((current_class & _VISIBLE > 0) & (next_class & _BLANK > 0))
        | ((current_class == _ALPHANUMERIC) & (next_class == _PUNCTUATION))
        | (precedes_word & (current_class == _LINE_BREAK))
    )
    is_boundary[:-2] |= precedes_word
    return is_boundary
