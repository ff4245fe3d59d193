"""Splitting and hashing the words of many texts at once, inside a task."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    lengths_to_offsets,
    hash_multipliers,
    owners,
    concat_ranges,
    splitmix64,
)

# The arrays made from this much text fit a processor's cache.
SLICE_BYTES = 256 * 1024

# Space, and tab to carriage return.
BLANKS = " \t\n\v\f\r"
SPACE = ord(" ")


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive runs of rows, each with at most ``SLICE_BYTES`` of text before its last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], ddl: str
) -> Callable[[str], Column]:
    """A column function that runs ``compute`` on slices of a text column.

    It is marked as nondeterministic only to keep the optimizer from evaluating it twice.
    """

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[rows]) for rows in iter_slices(texts)])

    return F.arrow_udf(over_slices, ddl).asNondeterministic()


def _encode_texts(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def decode_texts(texts: pa.Array) -> list[str]:
    """The texts as strings. Null is read as empty, and invalid UTF-8 as U+FFFD."""
    return [text.decode(errors="replace") for text in _encode_texts(texts)]


def lower_case(character: str) -> str:
    return (
        character.casefold()[0] if character.isupper() else character.replace("ς", "σ")
    )


def is_combining_mark(character: str) -> bool:
    """Whether a character is an accent or vowel sign that belongs to the letter before it."""
    return unicodedata.category(character).startswith("M")


class WordOffsets(NamedTuple):
    """Where words start and end among the bytes of ``Texts``, and the bounds of each text's."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def _replace_if_same_width(character: str, spelled: str) -> str:
    width = len(character.encode(errors="surrogateescape"))
    if spelled.isascii():
        return spelled * width
    return (
        spelled if len(spelled.encode(errors="surrogateescape")) == width else character
    )


class TextBuffer:
    """The UTF-8 bytes of some texts, with a line break before, between and after them.

    Text ``i`` starts at byte ``starts[i]``. Null is read as empty.
    """

    def __init__(self, texts: pa.Array) -> None:
        encoded = _encode_texts(texts)
        # The padding lets eight bytes be read from any place in a text.
        self.data = b"\n".join([b"", *encoded, b" " * 8])
        self.starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        codes = np.frombuffer(self.data, np.uint8)
        self._wide = np.flatnonzero(codes > 127)
        self._wide_bytes = codes[self._wide]

    def __len__(self) -> int:
        return len(self.starts) - 1

    def spelled(self, spelling: Callable[[str], str]) -> np.ndarray:
        """The bytes with every character replaced, asking once for each distinct character.

        Nothing moves: an ASCII replacement is repeated over all the bytes of a wider character,
        and any other one of another width is not made.
        """
        table = "".join(spelling(chr(code)) for code in range(128)).encode() + bytes(
            128
        )
        spelled = np.frombuffer(bytearray(self.data.translate(table)), np.uint8)
        wide = self._wide_bytes.tobytes().decode(errors="surrogateescape")
        replaced = wide.translate(
            {ord(c): _replace_if_same_width(c, spelling(c)) for c in set(wide)}
        )
        spelled[self._wide] = np.frombuffer(
            replaced.encode(errors="surrogateescape"), np.uint8
        )
        return spelled

    def words(self, spelled: np.ndarray) -> WordOffsets:
        """The longest runs of bytes other than spaces."""
        inside = spelled != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts = edges[::2] + 1
        return WordOffsets(starts, edges[1::2] + 1, starts.searchsorted(self.starts))

    def hashed_words(
        self, spelling: Callable[[str], str]
    ) -> tuple[np.ndarray, WordOffsets]:
        """The runs of characters that aren't spelled as a space, after their hashes."""
        spelled = self.spelled(spelling)
        words = self.words(spelled)
        return hash_words(spelled, words), words

    def characters_before(self, places: np.ndarray) -> np.ndarray:
        """Places among the bytes, as places among the code points."""
        return places - self._wide[self._wide_bytes < 0xC0].searchsorted(places)


def hash_words(spelled: np.ndarray, words: WordOffsets) -> np.ndarray:
    """A 64-bit hash of each word: the sum of the hashes of its pieces of eight bytes."""
    from_each_byte = np.ndarray(len(spelled) - 7, "<u8", spelled, strides=1)

    def piece_hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        left = (ends - starts).view(np.uint64)
        own_bytes = from_each_byte[starts] << (64 - 8 * np.minimum(left, 8))
        return splitmix64(own_bytes + left * hash_multipliers(1))

    hashes = piece_hashes(words.starts, words.ends)
    long = np.flatnonzero(words.ends - words.starts > 8)
    starts = words.starts[long]
    ends = words.ends[long]
    further = (ends - starts - 1) >> 3
    word = owners(further)
    np.add.at(
        hashes,
        long[word],
        piece_hashes(starts[word] + 8 * concat_ranges(1, further), ends[word]),
    )
    return hashes
