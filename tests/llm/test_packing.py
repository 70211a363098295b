"""Packing: token ids equal the tokenizer's own, every token has one place, little padding."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tableworks.llm import packing
from tableworks.llm.packing import ChunkTokenizer, cut_documents, pack_documents, packed_documents_job

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_token_ids(tokenizer):
    texts = [
        "It's l'été... «Non!» 12.5% of X_y|z's", None, "", "   ", "a", "b", "<|startoftext|>x<|STARTOFTEXT|> don't&&&'s", "été a b c d",
        "日本語 text、混在", "tab\tnew\nline\x00nul \x1f", "'''s", "x" * 70_000, "é,é. ß!ß A!b?C3d4",
    ]  # made up for the test
    own = ChunkTokenizer(PATH)
    for _ in range(2):
        for text, ids in zip(texts, own.encode(pa.array(texts))):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text
        own.forget()


def check_places(pieces, size=2048):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return sequences


def test_all_documents(spark, folder, tokenizer):
    pieces = packed_documents_job(spark, folder).collect()
    sequences = check_places(pieces)
    expected = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected += [(r.doc_id, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048]), len(ids)) for s in range(0, len(ids), 2048)]
    assert sorted((tuple(p)[:5] for p in pieces), key=str) == sorted(expected, key=str)
    total = sum(p.length for p in pieces)
    assert len(sequences) <= 1.02 * total / 2048 + 1


def test_odd_rows(spark, documents):
    docs = documents((1, None), (1, None), (None, ""), (2, "w " * 5000)).selectExpr("*", "1 as length", "2 as pack_group")
    pieces = pack_documents(docs, PATH, with_ids=True).collect()
    check_places(pieces)
    assert sorted((p.doc_id or 0, p.start, p.length) for p in pieces) == [(0, 0, 1), (1, 0, 1), (1, 0, 1), (2, 0, 2048), (2, 2048, 2048), (2, 4096, 905)]
    assert all(len(p.ids) == p.length for p in pieces)
    assert cut_documents(documents(), PATH).count() == 0 and pack_documents(documents(), PATH).count() == 0


def test_repeated_rows_spread(spark, documents, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    pieces = pack_documents(documents(*[(1, "one and the same")] * 1000), PATH).collect()
    check_places(pieces)
    groups = Counter(p.sequence_id >> 32 for p in pieces)
    assert len(groups) == 10 and max(groups.values()) < 200
