"""Filter audits, vector codes and URL verdicts against plain versions on rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from fitrelay.llm import vector_codes
from fitrelay.llm.filter_audit import TEXT_FILTERS, audit_filters, mask_counts
from fitrelay.llm.url_filter import UrlRule, host_edges, judge_urls, page_links, spread

WORDS = "ash birch cedar elm fir oak pine yew"


def audit_plainly(docs: list[tuple], labels: dict) -> dict:
    """Every order applied document by document."""
    first: dict[str, int] = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    rows = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": doc_id is not None and first[text] < doc_id}
        rows.append((source or "", "".join(x for x in failed if failed[x]), *labels.get(doc_id, (0, 0))))
    found, shares = {}, Counter()
    for part in {row[0] for row in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [row for row in rows if row[0] == part]
            gone: list[tuple] = []
            for step, letter in enumerate(order, 1):
                now = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                found[part, order, step] = (
                    len(left), len(now), sum(letter in row[1] for row in gone),
                    sum(letter == row[1] for row in rows if row[0] == part), sum(row[2] for row in now), sum(row[3] for row in now))
                gone += now
                shares[part, letter] += len(now)
    return {key: (*value, shares[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_audit_equals_every_order_applied_in_turn(spark):
    long = " ".join(f"{word}{at}" for at in range(30) for word in WORDS.split())
    texts = [None, "", " \n", "A B C", "50 % of #1", long, long, long + " |", long + " A" * 90, f"{WORDS} " * 40, "é" * 50, "É Z"]
    docs = [(at, text, ("x", "y", None)[at % 3]) for at, text in enumerate(texts * 2)]
    docs += [docs[5], docs[5], (None, long, "x"), (None, "", None)]
    labels = {at: (at % 2, at % 5 == 0) for at in range(20)}
    table = spark.createDataFrame([(*row, "p") for row in docs], "doc_id long, text string, source string, part string")
    marks = spark.createDataFrame([(at, quality, int(toxic)) for at, (quality, toxic) in labels.items()] + [(None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    found = audit_filters(mask_counts(table.repartition(3), marks), TEXT_FILTERS).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == audit_plainly(docs, labels)
    assert audit_filters(mask_counts(table.limit(0), marks), TEXT_FILTERS).count() == 0


def codes_plainly(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    pieces = np.floor(vectors * 256).astype(int).reshape(len(vectors), parts, -1)
    books = pieces[:entries].transpose(1, 0, 2).copy()
    for done in range(rounds + 1):
        away = ((pieces[:, :, None] - books) ** 2).sum(3)
        codes = away.argmin(2)
        for part, entry in np.ndindex(books.shape[:2]) if done < rounds else ():
            mine = pieces[codes[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(0) // len(mine)
    return codes, away.min(2).sum(1), books


@pytest.mark.parametrize("width", [1, 3])
def test_codes_equal_plain_clustering(spark, width):
    random = np.random.default_rng(5)
    vectors = np.round(random.normal(random.integers(-2, 2, (900, 1)), 0.3, (900, 4 * width)), 2).astype(np.float32)
    vectors[100:140] = vectors[7]
    rows = [(at, at % 3 or None, vector.tolist(), "c") for at, vector in enumerate(vectors)]
    odd = [(-5, 1, None, "c"), (-4, 1, [], "c"), (-3, 1, [None] * 4 * width, "c"), (-2, 1, [float("nan")] * 4 * width, "c"),
           (-1, 1, [float("-inf")] * 4 * width, "c"), (1000, 1, [0.5], "c")]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<float>, code string").repartition(3)
    found, books = vector_codes.compress(table, parts=4, entries=20)
    codes, errors, plain_books = codes_plainly(vectors, 4, 20, 2)
    assert np.array_equal(books, plain_books)
    assert {row.vec_id: (row.label, row.code, row.error) for row in found.collect()} == {
        at: (at % 3 or None, code.astype(np.uint8).tobytes().hex(), error) for at, (code, error) in enumerate(zip(codes, errors))}


def test_codes_of_no_and_of_few_vectors(spark):
    schema = "vec_id long, label int, vector array<float>"
    found, books = vector_codes.compress(spark.createDataFrame([(1, 1, None)], schema), parts=2)
    assert found.count() == 0 and books.size == 0
    found, books = vector_codes.compress(spark.createDataFrame([(1, 1, [1.0, 2.0])] * 3, schema), parts=2)
    assert [(row.code, row.error) for row in found.collect()] == [("0000", 0)] * 3
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, 1, [1.0, 2.0, 3.0])], schema), parts=2)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    # Ten bits per axis divide each of the eight cells further; their order stays that of the cells.
    ordered = cells[vector_codes.hilbert_order(cells)]
    assert np.abs(np.diff(ordered, axis=0)).sum(1).mean() < 1.3


def pagerank_plainly(edges: dict, seeds: dict, steps: int = 20) -> dict:
    total = sum(seeds.values())
    scores = start = {host: weight / total for host, weight in seeds.items()}
    for _ in range(steps):
        new = {host: 0.15 * score for host, score in start.items()}
        for (source, target), links in edges.items():
            out = sum(count for (other, _), count in edges.items() if other == source)
            new[target] = new.get(target, 0) + 0.85 * scores.get(source, 0) * links / out
        scores = new
    return scores


def test_scores_equal_plain_pagerank(spark):
    edges = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 5, ("d", "a"): 1, ("c", "e"): 1}
    seeds = {"a": 3, "d": 1}
    found = spread(spark.createDataFrame([("allow", *pair, links) for pair, links in edges.items()],
                                         "kind string, source string, target string, links long"),
                   spark.createDataFrame([("allow", *seed) for seed in seeds.items()], "kind string, host string, weight long"))
    assert {row.host: row.score for row in found.collect()} == pytest.approx(
        {host: score for host, score in pagerank_plainly(edges, seeds).items() if score})


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    rules = [UrlRule("block", "bad.example"), UrlRule("allow", "good.example", "/en/"), UrlRule("block", "good.example", "/en/ads")]
    urls = ["http://www.BAD.example/x", "https://good.example/en/1?u=http://bad.example", "https://good.example/en/ads#1",
            "http://farm.example/", "http://shop.example", "http://alone.example/É", None, "no address", "http://notbad.example/"]
    html = ["", '<A class=x href="http://shop.example/1"> <a href="/en/2">', "", "<a href='http://bad.example/'>x</a>", None, "", "", "", ""]
    pages = spark.createDataFrame([(at, *row, "r") for at, row in enumerate(zip(urls, html))], "page_id long, url string, html string, rule string")
    found = {row.page_id: tuple(row)[1:5] for row in judge_urls(pages, page_links(pages), rules).collect()}
    assert found == {
        0: ("www.bad.example", "/x", "bad.example/", "block"), 1: ("good.example", "/en/1", "good.example/en/", "allow"),
        2: ("good.example", "/en/ads", "good.example/en/ads", "block"), 3: ("farm.example", "/", None, "allow"),
        4: ("shop.example", "", None, "allow"), 5: ("alone.example", "/É", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("notbad.example", "/", None, "allow")}
    # The farm links to another host of the blocked site; a link to the page itself counts against it.
    more = pages.union(spark.createDataFrame([(9, "http://bad.example/", "", "r"), (9, "http://bad.example/", "", "r")], pages.schema))
    found = [(row.page_id, row.verdict) for row in judge_urls(more, page_links(more), rules).collect()]
    assert (3, "block") in found and (4, "allow") in found and found.count((9, "block")) == 2
    assert judge_urls(pages.limit(0), page_links(pages.limit(0)), rules).count() == 0
    assert {tuple(row) for row in host_edges(page_links(pages)).collect()} == {
        ("good.example", "shop.example", 1), ("farm.example", "bad.example", 1)}
