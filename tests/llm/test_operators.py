"""Corpus operators against plain-Python versions on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import sys
import textwrap
from collections import Counter
from itertools import product

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fitrelay.llm import bpe, licenses, packing, quality, simhash, substrings, toxicity, winnowing
from fitrelay.llm.graph import components
from fitrelay.llm.licenses import scan_licenses
from fitrelay.llm.lines import drop_site_lines, host_of, html_lines
from fitrelay.llm.revisits import resolve_revisits
from fitrelay.llm.texts import Remembered, worker_state

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, key string, fingerprint string, n_words string, spans string"


def invented(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("ash birch cedar elm fir oak pine yew".split()) + str(pick.randrange(90))
                    for _ in range(words))


PASSAGE = invented(1, 50)
TEXTS = [
    None, "", " \t\n", "word", "It's 12 o'clock,\r\n\r\n  you'll see... ", "aaaaaaaaaaaaaaaaaaa" * 40, "é́ ß İstanbul Σας 漢字かな 🙂🙂",
    "<|endoftext|> is plain", invented(2, 200), invented(2, 200), invented(3, 90) + "\n" + PASSAGE + " end",
    PASSAGE + "\n" + invented(4, 70), "one two three " * 40, invented(5, 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a missing id, and extra columns named like results."""
    rows = [(at, text, "k", "f", "n", "s") for at, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8], (None, TEXTS[8], "k", "f", "n", "s")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_equals_the_usual_library(docs, no_docs):
    tokenizer = bpe.tokenizer(RANKS)
    usual = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    rows = bpe.encode_texts(docs, RANKS).where("doc_id IS NOT NULL").collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == usual.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode_texts(no_docs, RANKS).count() == 0


def test_winnowing_keeps_rightmost_minimum_of_each_window(spark):
    text = invented(6, 60)
    row = winnowing.with_fingerprint(spark.createDataFrame([(text,), (text,), (None,)], "text string"), "text", "kept").collect()
    assert row[0].kept == row[1].kept and row[2].kept == []
    found = {winnowing.LAST_POSITION - (gram & winnowing.LAST_POSITION): gram >> 31 for gram in row[0].kept}
    assert all(any(at in found for at in range(start, start + 8)) for start in range(60 - 4 - 7))
    shared = winnowing.with_fingerprint(spark.createDataFrame(
        [(invented(7, 30) + " " + " ".join(text.split()[10:22]) + " " + invented(8, 30),)], "text string"), "text", "kept").first()
    assert {gram >> 31 for gram in shared.kept} & set(found.values())


def test_one_more_character_in_text_without_spaces_changes_few_grams(spark):
    pick = random.Random(9)
    text = "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(3000))
    rows = spark.createDataFrame([(text, text[:100] + "新" + text[100:])], "a string, b string")
    rows = winnowing.with_fingerprint(winnowing.with_fingerprint(rows, "a", "left"), "b", "right")
    assert rows.select(winnowing.likeness(F.col("left"), F.col("right"))).first()[0] > 0.95


@pytest.mark.parametrize("blocks", [1, 4])
def test_next_row_by_descending_id(spark, blocks):
    ids = random.Random(3).sample(range(1000), 50)
    rows = winnowing.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), "doc_id", ["text"], blocks)
    falling = sorted(ids, reverse=True)
    assert {r.doc_id: int(r.next_text) for r in rows.collect()} == dict(zip(falling, falling[1:] + falling[:1]))


def test_simhash_groups_equal_all_pairs(spark, docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    by_id = {row.doc_id: row for row in rows}
    assert by_id[0].fingerprint == by_id[1].fingerprint == 0 and by_id[2].component_id == 0
    assert by_id[9].component_id == 8
    assert by_id[3].fingerprint % (1 << 64) == xxhash.xxh64_intdigest("word", 42)
    assert simhash.near_duplicates(no_docs).count() == 0

    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(5))) for c in centres for _ in range(40)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"))
    found = {r.node: r.component for r in components(links).collect()}
    group = {v[0]: v[0] for v in signed}
    for _ in range(8):
        for a in group:
            group[a] = min(group[b] for b in group if bin((a ^ b) % (1 << 64)).count("1") <= 4)
    assert {v: found.get(v, v) for v in group} == group


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(100), 100)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(100), 0), 500: 500, 501: 500}


@pytest.mark.parametrize("width", [35, 6])
def test_repeated_passages_equal_a_full_count(spark, docs, no_docs, width):
    rows = docs.select("doc_id", "text").collect()
    count = Counter(tuple(w[i:i + width]) for r in rows for w in [(r.text or "").encode().split()] for i in range(len(w) - width + 1))
    expected = []
    for row in rows:
        words, stays = (row.text or "").encode().split(), None
        stays = [True] * len(words)
        for i in range(len(words) - width + 1):
            if count[tuple(words[i:i + width])] > 1:
                stays[i:i + width] = [False] * width
        expected.append((row.doc_id or -1, len(words), stays.count(False), b" ".join(w for w, s in zip(words, stays) if s).decode()))
    found = [(r.doc_id or -1, r.n_words, r.n_removed, " ".join(w.decode() for w in r.text.encode().split()))
             for r in substrings.remove_repeated(docs, width).collect()]
    assert sorted(found) == sorted(expected)
    assert substrings.remove_repeated(no_docs).count() == 0


def test_quality_facts_and_rules(docs, no_docs):
    assert quality.facts_of(None) == quality.facts_of("") == (0,) * 7
    assert quality.facts_of("a b c a b c d\n#x |\n#x |\n\n!") == (12, 14, 4, 1, 6, 4, 1)
    good = sum(2 * 3 ** at for at in range(5))
    model = quality.fit_rules({good: 900, good - 2 * 3: 60, good - 2 * 27: 40})
    assert list(model.posterior(np.array([good, good - 6, good - 54])) > 0.5) == [True, False, False]
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {8, 9, 10, 11, 13, None}
    assert quality.keep_good(no_docs).count() == 0


def test_quality_rule_that_objects_at_random_is_outvoted():
    # Four rules object to 80% of bad texts and 1% of good ones, the last to 30% of either.
    counts: dict = {}
    for bad, *cast in product((0, 1), *[(0, 2)] * 5):
        objects = [0.8 if bad else 0.01] * 4 + [0.3]
        share = (0.1 if bad else 0.9) * math.prod(rate if vote == 0 else 1 - rate for vote, rate in zip(cast, objects))
        pattern = sum(vote * 3 ** at for at, vote in enumerate(cast))
        counts[pattern] = counts.get(pattern, 0) + 10_000 * share
    model = quality.fit_rules(counts)
    assert np.allclose(model.vote_rates[:, 0], [[0.8, 0.01]] * 4 + [[0.3, 0.3]], atol=0.01)
    good = sum(2 * 3 ** at for at in range(5))
    last, first, both = good - 2 * 81, good - 2, good - 2 - 2 * 3
    assert list(model.posterior(np.array([good, last, first, both])) > 0.5) == [True, True, True, False]


def test_punctuation_is_encoded_once(monkeypatch):
    words, asked = packing.WordIds(WORDS), []
    ids = words.ids
    monkeypatch.setattr(words, "ids", lambda text: asked.append(text) or ids(text))
    assert words.encode("One, two, Three,\nfour,") == ids("One, two, Three,\nfour,")
    assert asked == [","]


def test_packing_places_every_token_once(docs, no_docs):
    usual = Tokenizer.from_file(WORDS)
    usual.encode_special_tokens = True
    pieces = packing.token_pieces(docs, WORDS, 256)
    ids: dict = {}
    for row in pieces.where("doc_id IS NOT NULL AND doc_id <> 8").orderBy("doc_id", "piece").collect():
        assert row.start == 256 * row.piece and row.length == len(row.ids) // 4
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert ids == {at: [*usual.encode(text or "", add_special_tokens=False).ids, 0] for at, text in enumerate(TEXTS) if at != 8}
    places: dict = {}
    for row in packing.pack_pieces(pieces.drop("ids"), 256).collect():
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(map(len, places.values())) == pieces.count()
    for spans in places.values():
        spans.sort()
        assert [start for start, _ in spans] == [sum(n for _, n in spans[:at]) for at in range(len(spans))]
        assert sum(n for _, n in spans) <= 256
    assert packing.pack_pieces(packing.token_pieces(no_docs, WORDS).drop("ids")).count() == 0


def test_smallest_piece_gives_way_to_two_that_fit_better():
    # 60 + 35 leaves 5; 20 + 20 fill the room of 35 and 5.
    assert packing.fill_sequences({60: 1, 35: 1, 20: 2}, 100)[0] == ([60, 20, 20], 1)


def test_toxicity_finds_exact_neighbours_and_held_out_texts(spark, no_docs):
    pick, words = random.Random(2), [f"w{i}" for i in range(300)]
    rows = []
    for at in range(400):  # "vile" and "foul" stand for insults
        text = pick.choices(words, k=40) + (pick.sample(["vile", "fouling", "fouled"], 2) if at % 4 == 0 else [])
        rows.append((at, " ".join(pick.sample(text, len(text))), int(at % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    examples = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {row.doc_id: row.score for row in toxicity.score_texts(docs, examples).collect()}
    assert all((scores[at] >= 0.5) == bool(label) for at, _, label in rows[300:])
    assert scores[900] == scores[901] < 0.5
    # Cosines of whole vectors, without the index.
    def vector(text: str) -> np.ndarray:
        counts = toxicity.count_terms(text)
        made = np.array([(1 + np.log(counts[t])) * weight if t in counts else 0 for t, weight in zip(examples.terms, examples.term_weights)])
        return made / np.linalg.norm(made)

    numbers = {term: at for at, term in enumerate(examples.terms)}
    asked = [text for _, text, _ in rows[300:]]
    found = examples.index.nearest([(np.array([numbers[t] for t in toxicity.count_terms(text) if t in numbers]),
                                     vector(text)[[numbers[t] for t in toxicity.count_terms(text) if t in numbers]]) for text in asked], 10)
    every = np.array([vector(text) for text in asked]) @ np.array([vector(rows[at][1]) for at in examples.ids]).T
    for (near, closeness), cosines in zip(found, every):
        assert np.allclose(closeness, np.sort(cosines)[::-1][:10], atol=1e-5) and np.allclose(closeness, cosines[near], atol=1e-5)
    empty = toxicity.learn(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [0 <= row.score <= 1 for row in toxicity.score_texts(docs, empty).collect()] == [True] * 402


def test_toxicity_learns_from_few_examples(spark):
    pick = random.Random(4)  # made-up texts; "vile" stands for an insult
    rows = [(at, " ".join(pick.choices("ash birch cedar elm fir oak pine yew".split(), k=12) + ["vile"] * (at % 2)), at % 2) for at in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    examples = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 20").select("doc_id", "toxic"))
    scores = {row.doc_id: row.score for row in toxicity.score_texts(docs, examples).collect()}
    assert [scores[at] >= 0.5 for at in range(20, 24)] == [False, True, False, True]


def test_site_lines(spark, no_docs):
    rows = [("a", f"Menu\nown {at}\nMenu" if at < 15 else f"own {at}") for at in range(40)] + [("b", "Menu\nb")] * 3 + [(None, None), (None, "")]
    pages = spark.createDataFrame(rows, "host string, text string")
    found = drop_site_lines(pages, "host", 0.3, 5).collect()
    assert Counter(map(tuple, found)) == Counter([("a", f"own {at}") for at in range(40)] + rows[40:])
    assert drop_site_lines(no_docs, "key").count() == 0
    row = spark.createDataFrame([("HTTP://u@Www.X.org:80/p?q", "<head><title>t</title></head><p>a <b>b</b></p><!-- c --><div>1 &lt; 2</div>")], "u string, h string")
    assert tuple(row.select(host_of(F.col("u")), html_lines(F.col("h"))).first()) == ("www.x.org", "a b\n1 < 2")


def test_small_sites_lose_repeated_lines_too(spark):
    rows = [("a", f"Menu\nown {at}" if at else "own 0") for at in range(10)] + [("b", "Menu\nb")] * 2
    found = drop_site_lines(spark.createDataFrame(rows, "host string, text string"), "host").collect()
    assert Counter(map(tuple, found)) == Counter([("a", f"own {at}") for at in range(10)] + rows[10:])


def test_revisits(spark):
    schema = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, payload string"
    full, tag = {"etag": '"1"', "content-length": "3", "server": "x"}, {"etag": 'W/"1"', "content-length": "0", "age": "9"}
    rows = spark.sql("SELECT timestamp'2024-01-01 10:00' AS t").first().t
    at = lambda hours: rows.replace(day=1 + hours // 24, hour=hours % 24)
    captures = [
        (1, "http://www.A.org/x/?b=1&a=2&utm_source=f#top", at(1), 200, full, "old"), (2, "https://a.org/x?a=2&b=1", at(2), 304, tag, None),
        (3, "https://a.org/x?a=2&b=1", at(1), 304, tag, None), (4, "http://a.org/x?a=2&b=1", at(30), 200, {"etag": '"2"'}, "new"),
        (5, "http://a.org/x?a=2&b=1", at(50), 304, tag, None), (6, "http://a.org/x?a=2&b=1", at(51), 304, None, None),
        (7, None, at(5), 304, tag, None), (8, "http://a.org/x", None, None, None, None),
    ]
    rows = resolve_revisits(spark.createDataFrame([*captures, captures[0], captures[1]], schema)).collect()
    assert len(rows) == 10 and resolve_revisits(spark.createDataFrame([], schema)).count() == 0
    found = {row.record_id: row for row in rows}
    assert {at: row.resolution for at, row in found.items()} == {
        1: "full", 2: "resolved", 3: "no_original", 4: "full", 5: "changed", 6: "resolved", 7: "no_original", 8: "full"}
    assert found[2].payload == "old" and found[6].payload == "new" and found[5].refers_to == 4
    assert found[2].headers == {"etag": 'W/"1"', "content-length": "3", "server": "x", "age": "9"}


def test_licences_come_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Copyright\nReleased under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/x.py", "print()"), ("a/y.py", "print()"), ("a/b/z.py", "# Licensed under CC BY-NC 4.0."), ("q.py", None), (None, "text")]
    found = {row.path: (row.license, row.origin) for row in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "own"), "a/b/COPYING": ("Apache-2.0", "own"), "a/b/c/x.py": ("Apache-2.0", "inherited"),
                     "a/y.py": ("MIT", "inherited"), "a/b/z.py": ("CC-BY-NC-4.0", "own"), "q.py": (None, "none"), None: (None, "none")}


def test_unknown_licence_file_hides_those_above(spark):
    files = [("LICENSE", "Licensed under the Apache License, Version 2.0"), ("v/LICENSE", "Ask Ann first."), ("v/s/x.py", "print()"),
             ("w/NOTICE", "Made by Ann."), ("w/x.py", "print()")]
    found = {row.path: (row.license, row.origin, row.found_in)
             for row in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["v/s/x.py"] == found["v/LICENSE"] == (None, "unknown", "v/LICENSE")
    assert found["w/x.py"] == ("Apache-2.0", "inherited", "LICENSE")


def test_whole_licence_texts_and_wrapped_headers(spark):
    texts = dict(licenses.whole_texts())
    files = [(f"{name}/LICENSE", f"Copyright (c) 2021 Ann Example\n\n{text}") for name, text in texts.items()]
    gnu = licenses.GNU.format("General", "3")
    files += [("GPL-3.0/x.py", "#!/bin/python\n# Tool that counts birds.\n#\n# Copyright (C) 2021 Ann Example\n#\n# " + "\n# ".join(textwrap.wrap(gnu, 60)) + "\n\nimport os\n"),
              ("MIT/x.c", "/*\n" + texts["MIT"] + "\n*/\nint main() { return 0; }"),
              (f"{licenses.RESERVED}/x.txt", "Some text.\nCopyright 2021 Example Ltd. All rights reserved.\nMore.")]
    found = {row.path: row.license for row in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {path: path.split("/")[0] for path, _ in files}


def test_pipeline_stages_keep_the_columns(spark, docs, no_docs):
    for start in (docs, no_docs):
        table = start.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"),
                             *[F.lit("own").alias(name) for name in ("key", "copy", "common", "site", "page", "row", "facts", "_part", "_row")])
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns, table = table.columns, stage(spark, table, "")
            assert table.columns == columns and table.where("key <> 'own' OR copy <> 'own' OR site <> 'own' OR facts <> 'own'").count() == 0
        assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() >= (start is docs)


def test_workers_remember_a_bounded_number_of_bytes():
    known = Remembered(str.upper, limit=100_000)
    assert all(known[str(at)] == str(at) and known[f"w{at}"] == f"W{at}" for at in range(5000))
    assert sum(sys.getsizeof(key) + sys.getsizeof(value) for key, value in known.items()) < 100_000
    assert worker_state(Remembered, str.lower) is worker_state(Remembered, str.lower)
    assert worker_state(dict) == {} and not worker_state(Remembered, str.lower)
