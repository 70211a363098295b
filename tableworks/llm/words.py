"""Words of whole text columns as numbers, for tasks that compare very many word sequences.

Texts arrive as Arrow arrays.  A table of 256 numbers says which bytes belong
to words and which bytes count as equal; words become 64-bit hashes, and the
hash of several consecutive words is computed from running sums, so no Python
object is made per word.  Work goes through slices of whole texts of about
``SLICE_BYTES``, which bounds memory however large a batch is; a text that is
longer forms a slice of its own.

Null texts count as empty and have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(is_word, fold_case: bool) -> np.ndarray:
    """Number of each byte value: 0 outside words, else random but fixed; A-Z like a-z if ``fold_case``."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    table[[b for b in range(256) if not is_word(b)]] = 0
    return table


def _is_space(b: int) -> bool:
    return b == 32 or 9 <= b <= 13


# Runs of anything but ASCII white space, letter case ignored.
SPACED = byte_table(lambda b: not _is_space(b), fold_case=True)
# Runs of ASCII letters and digits and of all characters beyond ASCII, letter case ignored.
ALPHANUMERIC = byte_table(lambda b: chr(b).isalnum() if b < 128 else True, fold_case=True)
# Runs of anything but ASCII white space, letter case kept.
EXACT = byte_table(lambda b: not _is_space(b), fold_case=False)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2 ... modulo 2 ** 64, ``n`` of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of ``values`` from one start to the next; zeros at a run's end don't count."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    weighted = values * powers(_STEP, len(values))
    return mix(np.add.reduceat(weighted, starts) * powers(_STEP_INVERSE, len(values))[starts])


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]`` to ``first[i + 1]`` are those of text ``i``."""

    data: np.ndarray  # UTF-8 bytes of the texts, one after another
    text_at: np.ndarray  # where each text begins in data, and where the last ends
    starts: np.ndarray  # where each word begins in data
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all words with ``n - 1`` more after them in their text, and the hash of those ``n`` words."""
        count = len(self.hashes)
        if count < n:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        sums = np.zeros(count + 1, dtype=np.uint64)
        np.cumsum(self.hashes * powers(_STEP, count), out=sums[1:])
        at = np.arange(count - n + 1)
        left = np.repeat(self.first[1:], np.diff(self.first))[: len(at)] - at
        at = at[left >= n]
        return at, mix((sums[at + n] - sums[at]) * powers(_STEP_INVERSE, count)[at] + np.uint64(n))


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text boundaries of consecutive slices of whole texts."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE_BYTES, side="right")) - 1)
        yield data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        i = j


def cut_long(texts: pa.Array, after: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Texts with those beyond ``SLICE_BYTES`` in parts of about that size, and the position of the text each part is from.

    A text is only cut behind bytes for which ``after``, a table of 256 flags, is true.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    is_long = pc.greater(pc.binary_length(texts), SLICE_BYTES).to_numpy(zero_copy_only=False)
    parts, rows, done = [], [], 0
    for i in np.flatnonzero(is_long).tolist():
        data = np.frombuffer(texts[i].as_buffer(), dtype=np.uint8)
        ends = np.flatnonzero(after[data]) + 1
        wanted = np.searchsorted(ends, np.arange(SLICE_BYTES, len(data), SLICE_BYTES))
        bounds = np.unique(np.concatenate([[0], ends[wanted[wanted < len(ends)]], [len(data)]]))
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        parts += [texts[done:i], pieces]
        rows += [np.arange(done, i), np.full(len(pieces), i)]
        done = i + 1
    return pa.concat_arrays([*parts, texts[done:]]), np.concatenate([*rows, np.arange(done, len(texts))])


def words_of(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Words of all texts in order, slice by slice."""
    for data, text_at in text_slices(texts):
        values = table[data]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = text_at[:-1][text_at[:-1] < len(data)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        yield Words(data, text_at, starts, segment_hashes(values, starts), np.searchsorted(starts, text_at))
