"""Split Arrow strings into words, lines and shingles, represented as 64-bit hashes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from jamcast.llm.memory import release_freed_memory
from jamcast.llm.ragged import (
    Ragged,
    permutation_multipliers,
    concat_ranges,
    mix64,
    chunk_slices,
)

WHITE_SPACE = b" \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum()
)
SET_DIGEST_TYPE = "struct<high: long, low: long>"

# Bytes of text processed at a time, sized so the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_SPACE = ord(" ")
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``SLICE_BYTES`` of ``text`` each, without splitting any text."""
    for batch in batches:
        for rows in chunk_slices(to_utf8_bytes(batch["text"]).offsets, SLICE_BYTES):
            yield batch[rows]
    release_freed_memory()


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. ``starts`` and ``ends`` are byte offsets into ``text.values``."""

    text: Ragged
    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray

    def lines(self) -> tuple[Ragged, np.ndarray]:
        """Return the word hashes and the text index of each line that contains words."""
        line_starts = np.searchsorted(
            self.starts, np.flatnonzero(self.text.values == ord("\n"))
        )
        offsets = np.union1d(line_starts, self.hashes.offsets)
        text_indices = np.searchsorted(self.hashes.offsets, offsets[:-1], "right") - 1
        return Ragged(self.hashes.values, offsets), text_indices


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on ASCII separators and hash each word, with A-Z lowercased."""
    text = to_utf8_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalised = np.frombuffer(
        text.values.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    in_word = normalised != _SPACE
    is_boundary = np.ones(len(normalised), bool)
    is_boundary[1:] = in_word[1:] != in_word[:-1]
    is_boundary[text.offsets] = True
    starts = np.flatnonzero(is_boundary & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word[:-1]) + 1
    hashes = Ragged(
        _hash_bytes(normalised, starts, ends), np.searchsorted(starts, text.offsets)
    )
    return Words(text, hashes, starts, ends)


def _hash_bytes(padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks, mixing in each chunk's distance from the end of its range."""
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (chunks[offsets] << excess_bits)
            + remaining.view(np.uint64) * np.uint64(_BASE)
        )

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, sizes[word_indices] - chunk_offsets
        ),
    )
    return hashes


def phrase_hashes(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a rolling hash of each ``words[start:end]``. The cost is independent of phrase length."""
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        words * np.full(len(words), _BASE, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(words), _INVERSE_BASE, np.uint64).cumprod()
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each row's n-grams of ``width`` words. A shorter row has one shingle; an empty row has none."""
    widths = np.minimum(words.sizes, width)
    counts = np.where(widths > 0, words.sizes - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return Ragged.of_sizes(
        phrase_hashes(words.values, starts, starts + np.repeat(widths, counts)), counts
    )


def minhash_bands(sets: Ragged, bands: int, rows: int) -> Ragged:
    """Return ``bands`` LSH keys per set, each combining ``rows`` MinHashes."""
    keys = np.zeros((bands, len(sets)), np.uint64)
    for multipliers in permutation_multipliers(bands * rows).reshape(rows, bands):
        keys = mix64(
            keys
            + [
                sets.holding(sets.values * multiplier).reduce(np.minimum)
                for multiplier in multipliers
            ]
        )
    return Ragged.of_sizes(keys.T.ravel(), np.full(len(sets), bands))


def set_digests(sets: Ragged) -> pa.StructArray:
    """Return a 128-bit digest of each set of hashes."""
    halves = [
        sets.holding(mix64(sets.values + np.uint64(seed))).reduce(np.add)
        for seed in (1, 2)
    ]
    return pa.StructArray.from_arrays(
        [half.view(np.int64) for half in halves], ["high", "low"]
    )
