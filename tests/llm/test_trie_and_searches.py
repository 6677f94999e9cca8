"""The conversation trie and the exact searches against brute force, with odd rows among small made-up ones."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.forest import centroid_totals
from tidemark.llm.inner_products import largest_products
from tidemark.llm.lexical_search import rank_documents
from tidemark.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int, place int, n_leaves int"


@pytest.mark.parametrize("shape", ["chain", "star", "random", "pairs"])
def test_centroid_totals(shape):
    draw = random.Random(3)
    parent = {"chain": lambda k: k - 1, "star": lambda k: 0, "random": lambda k: draw.randrange(k), "pairs": lambda k: k - 1 if k % 2 else k}[shape]
    up = np.array([0, *[parent(k) for k in range(1, 300)]])
    values = np.array([[draw.randint(-5, 9), 1] for _ in up])
    depth, expected = np.zeros(300, int), values.copy()
    for k in range(300):
        depth[k] = depth[up[k]] + (up[k] != k)
    for k in range(299, 0, -1):
        if up[k] != k:
            expected[up[k]] += expected[k]
    assert np.array_equal(centroid_totals(up, depth, values), expected)


def brute_trie(turns, ids):
    """Rows of the trie from all prefixes, written out."""
    said = defaultdict(list, {c: [] for c in ids})
    for c, turn, role, text in turns:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(v)] for c, v in said.items()}
    members, children = defaultdict(list), Counter()
    for c in sorted(said):
        for k in range(len(said[c]) + 1):
            members[tuple(said[c][:k])].append(c)
    children.update(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, who in members.items():
        for k in range(len(n) + 1):
            leaves[n[:k]] += not children[n]
            saved[n[:k]] += (len(who) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
    ends = lambda n: hashlib.sha256(",".join(str(c) for c in members[n] if len(said[c]) == len(n)).encode()).hexdigest()
    return {(w[0], len(n)): (members[n[:-1]][0] if n else None, len(w), children[n], leaves[n], saved[n], ends(n)) for n, w in members.items()}


@pytest.mark.parametrize("block", [25, 50_000])
def test_conversation_trie(spark, block):
    """The turns are made up for the test."""
    draw, turns = random.Random(5), []
    for c in range(150):
        length = 60 if c in (7, 90) else draw.randint(1, 6)
        turns += [(c, k, "user" if k % 2 == 0 else "assistant", " ".join(["word"] * draw.randint(1, 2 if c % 3 else 1))) for k in range(length)]
    turns += [(150, None, None, None), (150, 1, "", "a b"), (151, None, "", ""), (151, 4, None, "a  b"), (152, 0, "user", "a" * 100_000), (None, 0, "user", "lost")]
    rows = spark.createDataFrame([(*t, "x", 1, 2, 3) for t in turns], TURNS)
    ids = [200, 201, 3]
    found = conversation_trie(rows, spark.createDataFrame([(i,) for i in ids], "conv_id long"), block)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == brute_trie(turns, ids)


def test_trie_without_turns(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


@pytest.mark.parametrize("block", [40, 20_000])
def test_largest_products(spark, block):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 9)) * draw.pareto(2, size=(400, 1)) * 20).astype(int)
    vectors[:40] = vectors[40:80]
    vectors[100:110] = 0
    rows = [(k, v.tolist(), 1, 2.0) for k, v in enumerate(vectors)]
    odd = [(400, None, 1, 2.0), (404, [1, None], 1, 2.0), (None, [1] * 9, 1, 2.0), rows[8], rows[8]]
    frame = spark.createDataFrame([*rows, *odd, (408, [50], 1, 2.0)], "vec_id long, vector array<long>, length int, block double")
    vectors, ids = np.vstack([vectors, [50] + [0] * 8]), np.append(np.arange(400), 408)
    expected = []
    for q in ids[ids % 4 == 0]:
        score = vectors @ vectors[ids == q][0]
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != q][:7]
        expected += [(q, n + 1, ids[k], score[k]) for n, k in enumerate(order)]
    assert sorted(map(tuple, largest_products(frame, F.col("vec_id") % 4 == 0, 7, block=block).collect())) == expected


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [2]), (4, [3]), (5, [-1])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, largest_products(frame, F.lit(True), 20).where("query_id < 5").collect())) == [(0, 1, 4, 6), (0, 2, 5, -2), (4, 1, 0, 6), (4, 2, 5, -3)]
    assert largest_products(frame.where("false"), F.lit(True)).collect() == []


@pytest.mark.parametrize("postings", [300, 2_000_000])
def test_ranked_documents(spark, postings):
    draw = random.Random(4)
    text = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choice(["Été", "x1", "The", "the"]) if draw.random() < 0.3 else f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(n))
    docs = [(k, text(draw.randint(1, 60))) for k in range(300)]
    docs += [docs[5], (300, None), (301, ""), (302, " .,\n"), (303, "w1 " * 500_000), (304, docs[7][1]), (None, "w1 w2")]
    items = [(k, text(20)) for k in range(30)] + [(30, None), (31, "?"), (32, "nowhere")]
    items += [items[3], (33, "w2"), (33, "w3 w3"), (None, "w5")]
    terms = lambda s: Counter(w.lower() for w in re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (s or "").encode()))
    counts = [(i, terms(t)) for i, t in docs if i is not None]
    length, filled = sum(c.total() for _, c in counts), sum(bool(c) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    wanted = defaultdict(Counter)
    for i, t in set(items):
        wanted[i] += terms(t)
    expected = set()
    for i, words in wanted.items():
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * filled // length
            weight = lambda w: math.floor(1000 * math.log((2 * filled + 2) / (2 * held[w] + 1)))
            scores.append((-sum(n * weight(w) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, n in words.items()), doc))
        expected |= {(i, n + 1, doc, -s) for n, (s, doc) in enumerate(sorted(scores)[:5]) if s < 0}
    items = spark.createDataFrame([(*r, 1, 2) for r in items], "item_id long, text string, number int, rank int")
    docs = spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, score int, n int")
    assert {tuple(r) for r in rank_documents(docs, items, 5, postings=postings).collect()} == expected
    assert rank_documents(docs.where("false"), items).collect() == rank_documents(docs, items.where("false")).collect() == []
