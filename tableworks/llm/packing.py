"""Pack tokenized documents into training sequences of fixed length with little padding.

Documents are tokenized and cut into pieces of at most one sequence.  Pieces
are dealt to packing groups of bounded size.  Within a group only the
histogram of piece lengths matters: lengths are placed from the longest to the
shortest, each into the emptiest packs with room, and equal packs are kept as
one pattern with a count.  Patterns are then joined back to the pieces by
their rank among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableworks.llm.words import EXACT, segment_hashes, text_slices
from tableworks.session import durable
from tableworks.sources.files import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
GROUP_PIECES = 500_000
KNOWN_CHUNKS = 3_000_000
_SLOT_BITS = 23


class ChunkTokenizer:
    """Token ids of whole texts, by tokenizing each distinct chunk between blanks once.

    For tokenizers that never join characters across white space, nor an ASCII
    letter with ASCII punctuation or a digit beside it.  Apostrophes and
    vertical bars (contractions, special tokens) and punctuation beside
    characters beyond ASCII keep their word whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        """Start with no known chunks; chunk 0 stands for unknown ones."""
        self.slots = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self.hashes = np.zeros(1, dtype=np.uint64)
        self.at = np.zeros(1, dtype=np.int64)
        self.sizes = np.zeros(1, dtype=np.int32)
        self.ids = np.empty(0, dtype=np.uint32)

    @staticmethod
    def chunk_starts(data: np.ndarray, text_at: np.ndarray, inside: np.ndarray) -> np.ndarray:
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = text_at[:-1][text_at[:-1] < len(data)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return starts
        beyond = data >= 128
        letter = beyond | (((data | 32) >= 97) & ((data | 32) <= 122))
        turn = np.flatnonzero((letter[1:] != letter[:-1]) & inside[1:] & inside[:-1] & ~begins[1:]) + 1
        whole = np.concatenate([np.flatnonzero((data == 39) | (data == 124)), turn[beyond[turn] | beyond[turn - 1]]])
        kept = np.zeros(len(starts), dtype=bool)
        kept[np.searchsorted(starts, whole, side="right") - 1] = True
        turn = turn[~kept[np.searchsorted(starts, turn, side="right") - 1]]
        begins[turn] = True
        return np.flatnonzero(begins)

    def learn(self, chunks: list[str], hashes: np.ndarray) -> np.ndarray:
        """Tokenize new chunks and return their numbers."""
        numbers = np.arange(len(self.hashes), len(self.hashes) + len(chunks), dtype=np.int32)
        ids, sizes = [], []
        for k in range(0, len(chunks), 4096):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(chunks[k : k + 4096], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.array([i for x in found for i in x], dtype=np.uint32))
        self.at = np.append(self.at, len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes)
        self.sizes = np.append(self.sizes, np.array(sizes, dtype=np.int32))
        self.hashes = np.append(self.hashes, hashes)
        self.ids = np.concatenate([self.ids, *ids])
        self.slots[hashes >> np.uint64(64 - _SLOT_BITS)] = numbers
        return numbers

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text in order."""
        for data, text_at in text_slices(texts):
            values = EXACT[data]
            starts = self.chunk_starts(data, text_at, values != 0)
            hashes = segment_hashes(values, starts)
            if len(self.hashes) > KNOWN_CHUNKS:
                self.forget()
            place = self.slots[hashes >> np.uint64(64 - _SLOT_BITS)]
            new = np.flatnonzero((self.hashes[place] != hashes) | (place == 0))
            if len(new):
                distinct, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
                example = new[example]
                ends = np.append(starts[1:], len(data))[example]
                raw = data.tobytes()
                # A chunk runs to the next one's start, so it may end in blanks.
                chunks = [raw[a:b].decode().rstrip(" \t\n\v\f\r") for a, b in zip(starts[example].tolist(), ends.tolist())]
                place[new] = self.learn(chunks, distinct)[which]
            sizes = self.sizes[place]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.ids[np.repeat(self.at[place] - (ends - sizes), sizes) + np.arange(total)]
            bounds = np.append(0, ends)[np.searchsorted(starts, text_at)]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield ids[a:b]


_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_loaded: dict[str, ChunkTokenizer] = {}


def _cutter(tokenizer: str, size: int, end: int, with_ids: bool):
    """Function from batches of (doc_id, text) to pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded.setdefault(tokenizer, None) or ChunkTokenizer(tokenizer)
        _loaded[tokenizer] = own
        for batch in batches:
            rows, tokens = [], []
            for doc, ids in zip(batch.column(0).to_pylist(), own.encode(batch.column(1))):
                ids = np.append(ids, end).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc, start, len(piece), zlib.crc32(piece), len(ids)))
                    tokens.append(piece)
            columns = [pa.array(c, type=pa.int64()) for c in zip(*rows)] if rows else [pa.array([], type=pa.int64())] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array([t.tolist() for t in tokens], type=pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


def cut_documents(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SEQUENCE_TOKENS,
    end: int = END_OF_TEXT,
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of at most ``size`` tokens: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if asked for, ``ids``.

    ``tokenizer`` is the path of a tokenizer file that the executors can read.
    Every document ends in the token ``end``, so a null or empty text still
    has one token.
    """
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    return rows.mapInArrow(_cutter(tokenizer, size, end, with_ids), _PIECES + (", ids array<int>" if with_ids else ""))


def pack_patterns(histogram: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packs for ``histogram[length]`` pieces of each length: how many packs hold which lengths."""
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in range(size, 0, -1):
        left = int(histogram[length])
        for room in range(size, length - 1, -1):
            packs = by_room.get(room)
            while packs and left:
                count, pattern = packs.pop()
                # As many pieces as level this pack with the next emptiest go in at once.
                used = min(count, left)
                left -= used
                if count > used:
                    packs.append((count - used, pattern))
                by_room.setdefault(room - length, []).append((used, (*pattern, length)))
            if not left:
                break
        each = size // length
        if left >= each:
            by_room.setdefault(size - each * length, []).append((left // each, (length,) * each))
        if left % each:
            by_room.setdefault(size - left % each * length, []).append((1, (length,) * (left % each)))
    return [p for packs in by_room.values() for p in packs]


def _packer(size: int):
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        """Sequence and offset of each piece of one group."""
        patterns = pack_patterns(np.bincount(pieces["length"], minlength=size + 1), size)
        slots, first = [], 0
        for count, pattern in patterns:
            sequence = np.arange(first, first + count)
            offset = 0
            for length in pattern:
                slots.append(np.stack([np.full(count, length), sequence, np.full(count, offset)]))
                offset += length
            first += count
        placed = np.concatenate(slots, axis=1)
        placed = placed[:, np.lexsort((placed[2], placed[1], placed[0]))]
        pieces = pieces.sort_values(["length", "doc_id", "start"], kind="stable")
        return pieces.drop(columns="pack_group").assign(sequence_id=placed[1] + (int(key[0]) << 32), offset=placed[2])

    return pack


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, filling sequences of ``size`` tokens.

    Groups hold about ``GROUP_PIECES`` pieces each, dealt by a number that each
    row has to itself, so one long or often repeated document spreads over all
    groups.  Token ids stay out of the groups and are joined back afterwards.
    """
    pieces = durable(pieces.withColumn("pack_row", F.monotonically_increasing_id()))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    has_ids = "ids" in pieces.columns
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("pack_row"), F.lit(groups))).drop("ids" if has_ids else "pack_row")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.drop("pack_group").schema]
    placed = dealt.groupBy("pack_group").applyInPandas(_packer(size), ", ".join([*fields, "sequence_id long", "offset long"]))
    return placed.join(pieces.select("pack_row", "ids"), "pack_row").drop("pack_row") if has_ids else placed


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Where every token of every document goes: one row per piece, as in ``cut_documents`` and ``pack_pieces``."""
    return pack_pieces(cut_documents(docs, tokenizer, with_ids=with_ids))


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed, with the tokenizer file in the folder that TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
