"""Whole corpus jobs over the small tables, against plain-Python versions of what they return."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from fitrelay.llm import bpe, jobs


@pytest.fixture(scope="module")
def texts(sf_small) -> dict[int, str]:
    table = pq.read_table(os.path.join(sf_small, "documents.parquet"), columns=["doc_id", "text"])
    return {doc: text or "" for doc, text in zip(*table.to_pydict().values())}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def results(job, spark, folder) -> dict[int, tuple]:
    rows = job(spark, folder).collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_byte_bpe(spark, sf_small, texts):
    ranks = bpe.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).ranks
    usual = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {doc: usual.encode_ordinary(text) for doc, text in texts.items()}
    assert results(jobs.byte_bpe_job, spark, sf_small) == {
        doc: (len(ids[doc]), sha256(" ".join(map(str, ids[doc]))), sha256(text)) for doc, text in texts.items()}


def test_fingerprints(spark, sf_small, texts):
    found = results(jobs.fingerprint_job, spark, sf_small)
    falling = sorted(texts, reverse=True)
    for doc, after in zip(falling, falling[1:] + falling[:1]):
        text, third = texts[doc], len(texts[doc]) // 3
        edited = text[:len(text) - third] + texts[after][:third]
        assert found[doc][:2] == (len(text), sha256(edited))
        assert 0 <= found[doc][4] <= 1 and 0 <= found[doc][5] <= 1
        if edited == text:
            assert found[doc][2] == found[doc][3] and found[doc][4] == 1
    by_text: dict = {}
    for doc, text in texts.items():
        assert by_text.setdefault(text, found[doc][2]) == found[doc][2]


def test_near_duplicates(spark, sf_small, texts):
    prints = {}
    for doc, text in texts.items():
        words = words_of(re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
        shingles = [" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64)
        prints[doc] = sum(1 << bit for bit in range(64)
                          if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
    component = {doc: doc for doc in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    found = {doc: row[:2] for doc, row in results(
        lambda *given: jobs.simhash_job(*given).select("doc_id", "fingerprint", "component_id"), spark, sf_small).items()}
    assert found == {doc: (f"{prints[doc]:016x}", component[doc]) for doc in texts}


def test_repeated_passages(spark, sf_small, texts):
    words = {doc: words_of(text) for doc, text in texts.items()}
    times = Counter(tuple(w[at:at + 35]) for w in words.values() for at in range(len(w) - 34))
    expected = {}
    for doc, w in words.items():
        gone = {at + step for at in range(len(w) - 34) if times[tuple(w[at:at + 35])] > 1 for step in range(35)}
        expected[doc] = len(w), len(gone), sha256(" ".join(word for at, word in enumerate(w) if at not in gone))
    assert results(jobs.repeated_passages_job, spark, sf_small) == expected


def test_quality(spark, sf_small, texts):
    found = results(jobs.quality_job, spark, sf_small)
    for doc, text in texts.items():
        words = words_of(text)
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + step for at in range(len(words) - 2) if threes[tuple(words[at:at + 3])] > 1 for step in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert found[doc][:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and found[doc][6])


def test_packing(spark, sf_small, texts):
    usual = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, total = {}, 0
    for doc, text in texts.items():
        ids = [*usual.encode(text, add_special_tokens=False).ids, 0]
        total += len(ids)
        for start in range(0, len(ids), 2048):
            piece = ids[start:start + 2048]
            expected[doc, start // 2048] = start, len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())
    rows = jobs.packing_job(spark, sf_small).collect()
    assert {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in rows} == expected
    sequences: dict = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert len(rows) == len(expected) and max(sequences.values()) <= 2048
    assert len(sequences) <= -(-total // 2048) + 1
