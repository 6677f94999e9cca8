"""Corpus operators against brute force, over small rows built here and with odd rows among them."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, licenses, packing, secrets, token_counts, toxicity
from tidemark.llm.decontamination import find_benchmark_passages
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.neighbours import MultiIndex, learn_codes, nearest_neighbours
from tidemark.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, score string, path int, band int, words int, block int"


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, 3, 4) for i, t in rows], SCHEMA)


def made_up_texts(seed, count, words=400):
    """Random words; some texts are copies, near copies or share a passage."""
    draw = random.Random(seed)
    word = lambda: f"w{int(draw.paretovariate(0.6)) % 5000}"
    passage = [word() for _ in range(80)]
    texts = []
    for k in range(count):
        own = [word() for _ in range(draw.randint(1, words))]
        if k % 5 == 1:
            own = texts[draw.randrange(len(texts))].split()
        if k % 5 == 2:
            own = [word() if draw.random() < 0.02 else w for w in texts[draw.randrange(len(texts))].split()]
        if k % 7 == 3:
            own[len(own) // 2 : len(own) // 2] = passage[draw.randint(0, 20) :]
        texts.append(draw.choice([" ", "\n", "  "]).join(own))
    return texts


def odd_rows(texts):
    rows = list(enumerate(texts))
    return [*rows, rows[3], rows[3], (len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, " \n "), (None, texts[0]), (len(rows) + 3, "é " * 60_000)]


def test_near_duplicates_match_all_pairs(spark):
    rows = odd_rows(made_up_texts(1, 120))
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        if i is not None:
            sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = near_duplicate_groups(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert (r.component_id, r.kept) == (None, True)
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)
    assert sum(not r.kept for r in found) > 20


def test_repeated_passages_match_all_windows(spark):
    rows = odd_rows(made_up_texts(2, 100))
    first = {}
    for i, text in rows:
        w = (text or "").split()
        for k in range(len(w) - 49):
            if i is not None:
                key = tuple(w[k : k + 50])
                first[key] = min(first.get(key, i), i)
    expected = []
    for i, text in rows:
        w = (text or "").split()
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if i is not None and first[tuple(w[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        expected.append((-1 if i is None else i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = remove_repeated_passages(frame(spark, rows)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found) == sorted(expected)
    assert sum(x[2] > 0 for x in expected) > 20


def test_benchmark_passages(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    rows = [
        (1, f"before {item.upper()} after"),
        (2, item.replace(" kappa lambda", "")),
        (3, f"{item} {item}"),
        (4, None),
        (5, "a short one here"),
        (6, item.replace("delta", "delta new")),
        (6, "nothing"),
        (None, item),
    ]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, "Short, one!"), (9, None), (10, "..."), (11, "absent words")], "item_id long, text string")
    found = {(r.doc_id, r.n_words): r for r in find_benchmark_passages(frame(spark, rows), benchmark).collect()}
    assert len(found) == len(rows)
    hits = {k: (r.n_hit, sorted(r["items"])) for k, r in found.items()}
    assert hits == {(1, 13): (11, [7]), (2, 9): (0, []), (3, 22): (22, [7]), (4, 0): (0, []), (5, 4): (2, [8]), (6, 12): (0, []), (6, 1): (0, []), (None, 11): (11, [7])}
    assert found[(6, 12)].n_near > 0 and found[(1, 13)].n_near == 0


def test_benchmark_passages_with_changed_words(spark):
    """Fifteen words, of which one in the middle is changed, or two at places that every window holds."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()
    changed = lambda *places: " ".join(f"other{k}" if k in places else w for k, w in enumerate(words))
    rows = [(1, changed(7)), (2, changed(6, 8)), (3, changed(6, 7, 8)), (4, changed())]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    near = lambda rows: {r.doc_id: (r.n_hit, r.n_near) for r in find_benchmark_passages(frame(spark, rows), benchmark).collect()}
    assert near(rows) == {1: (0, 6), 2: (0, 6), 3: (0, 0), 4: (15, 0)}
    assert near(rows[:1]) == {1: (0, 6)}


def test_neighbours_match_a_full_search(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((1500, 24)) * draw.uniform(0.5, 2, (1500, 1))
    x[100:400] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, []), (None, rows[5][1]), rows[20]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect()
    assert {r.query_id for r in found} == set(range(0, 1500, 20)) and len(found) == 750
    right = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
        right += len({r.vec_id for r in own} & {int(i) for i in best})
    assert right >= 0.9 * 750


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.7, 0.9])
def test_neighbours_of_vectors_with_a_common_direction(cosine):
    x = np.random.default_rng(9).standard_normal((6000, 128)) / np.sqrt(128)
    x = np.sqrt(1 - cosine) * x + np.sqrt(cosine) * np.eye(128)[0]
    x /= np.sqrt((x * x).sum(1))[:, None]
    codes = learn_codes(x, 1.0)
    index, right = MultiIndex(np.arange(len(x)), x, codes), 0
    for q in range(0, len(x), 100):
        best = [i for i in np.argsort(-(x @ x[q])) if i != q][:20]
        right += len({*index.search(q, x[q], codes(x[q : q + 1], query=True)[0], 20)[0]} & {*best})
    assert right >= 0.99 * 60 * 20


def test_neighbour_search_scores_a_vector_once():
    class Scored(np.ndarray):
        def take(self, rows, axis):
            scored.extend(rows)
            return np.asarray(self)[rows]

        def __getitem__(self, rows):
            return self.take(rows, 0)

    x = np.random.default_rng(4).standard_normal((3000, 32))
    x /= np.sqrt((x * x).sum(1))[:, None]
    codes = learn_codes(x, 1.0)
    index, scored = MultiIndex(np.arange(len(x)), x, codes), []
    index.vectors = index.vectors.view(Scored)
    ids, _ = index.search(7, x[7], codes(x[7:8], query=True)[0], 20)
    assert len(ids) == 20 and len(scored) == len(set(scored))


@pytest.fixture
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def mixed_texts(seed, count):
    """Made-up strings of characters that tokenizers treat in special ways."""
    draw = random.Random(seed)
    parts = [" ", " ", "  ", "a", "the", "ing", "\xa0", "\n", "\t", "é", "中", "7", "'s", "▁", "<s>", "<|endoftext|>", "🙂", ","]
    return ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(count)]


def test_token_counts_match_whole_texts(spark, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizers_dir}/piece_bpe_32k.model"
    rows = [*enumerate(mixed_texts(4, 3000)), (-1, None), (None, "x"), (0, "again")]
    model = SentencePieceProcessor(model_file=path)
    expected = sorted((-9 if i is None else i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows)
    found = token_counts.count_tokens(frame(spark, rows), path, limit=5).collect()
    assert sorted((-9 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
    assert all(r.over_limit == (r.n_tokens > 5) for r in found)


def test_packing_round_trip(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    rows = [*enumerate([*mixed_texts(5, 500), *made_up_texts(5, 60, words=1500)]), (1000, None), (1001, "")]
    found = packing.pack_documents(frame(spark, rows), path, packing.Capacity(tokens=256)).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = found[found.doc_id == i].sort_values("piece")
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids)
        assert own.length.tolist()[1:] == [256] * (len(own) - 1)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 256
    assert found.sequence_id.nunique() <= 1.02 * found.length.sum() / 256 + 1


def test_packing_spreads_repeated_rows(spark, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 50)
    found = packing.pack_documents(frame(spark, [(None, "same text")] * 600), f"{tokenizers_dir}/byte_bpe_50k.json").toPandas()
    assert len(found) == 600
    assert (found.sequence_id // 2**32).value_counts().max() < 150


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(6).integers(1, 101, 3000)
    sequence, _ = packing.best_fit(lengths, packing.Capacity(tokens=100, documents=3, attention=6000 + 4000))
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths).max() <= 100
    with pytest.raises(ValueError):
        packing.best_fit(np.array([90]), packing.Capacity(tokens=100, attention=8000))


def test_languages(spark):
    """Texts made of each language's common words; Greek is not learned."""
    common = {"en": "the of and to in is that it was for on are with as", "de": "der die und in den von zu das mit sich des auf ist im", "fr": "de la le et les des en un du une que est pour qui"}
    draw = random.Random(7)
    text = lambda lang: " ".join(draw.choices(common[lang].split(), k=40))
    rows = [(lang, text(lang)) for lang in common for _ in range(30)] + [(None, "x"), ("en", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    assert profiles.languages == ["de", "en", "fr"]
    documents = frame(spark, [(1, text("en")), (2, text("de")), (3, text("fr").upper()), (4, None), (5, "12 !"), (6, "ξένη γλώσσα"), (1, text("fr"))])
    found = sorted((r.doc_id, r.lang_pred) for r in language.identify_language(documents, profiles).collect())
    assert found[:6] == [(1, "en"), (1, "fr"), (2, "de"), (3, "fr"), (4, "und"), (5, "und")]
    assert sorted(r.doc_id for r in language.keep_identified(documents, profiles).collect()) == [1, 1, 2, 3]
    assert language.identify_language(frame(spark, [(1, "a")]).limit(0), profiles).count() == 0


def test_ranked_ngrams_match_counts(monkeypatch):
    """Small segments, so that texts are counted in several parts."""
    monkeypatch.setattr(language, "SEGMENT", 50)
    texts = [*made_up_texts(12, 20, words=60), None, "", "12", "Éa b", *mixed_texts(3, 40)]
    code = lambda g: ord(g[0]) if len(g) == 1 else (ord(g[0]) << 21 | ord(g[1])) + (1 << 62) if len(g) == 2 else ord(g[0]) << 42 | ord(g[1]) << 21 | ord(g[2])
    for text, found in zip(texts, language.ranked_ngrams(texts, 30), strict=True):
        marked = "\0" + "\0".join("".join(c if c.isalpha() else " " for c in (text or "").lower()).split()) + "\0"
        grams = [marked[k : k + n] for n in (1, 2, 3) for k in range(len(marked) - n + 1)]
        counts = Counter(code(g) for g in grams if (len(g) < 3 and g.strip("\0")) or (len(g) == 3 and g[1] > "\0"))
        assert found.tolist() == [c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:30]]


def test_language_samples_are_drawn_before_the_shuffle(spark):
    texts = spark.createDataFrame([("en", "a text")], "lang string, text string")
    plans = []
    counted = type(texts).mapInArrow
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(texts), "mapInArrow", lambda frame, *a: plans.append(frame._jdf.queryExecution().executedPlan().toString()) or counted(frame, *a))
        language.learn_profiles(texts)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_secrets():
    """All credentials here are made up for the test."""
    import json

    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2ln"
    plain = f"{part({'typ': 'none'})}.{part({'sub': 'nobody'})}.c2ln"
    number = lambda n: bytes([2, n]) + b"\x11" * n
    key = base64.b64encode(bytes([0x30, 6 * 10]) + number(8) * 6).decode()
    wrong = base64.b64encode(bytes([0x30, 6 * 10 + 1]) + number(8) * 6).decode()
    kinds = lambda text: [(s.kind, text[s.start : s.end]) for s in secrets.find_secrets(text)]
    assert kinds('é PassWord = "abcdefghijkl"') == [("assign", 'PassWord = "abcdefghijkl')]
    assert kinds("token: password: abcdefghijklmn") == []
    assert kinds("AKIA" + "B" * 14 + " AKIAB") == [("access", "AKIA" + "B" * 14)]
    assert kinds("x0123456789abcdef0g 0123456789abcde") == [("hex", "0123456789abcdef0")]
    assert kinds(f"see {signed} and {plain}") == [("token", signed)]
    assert kinds(f"{key} {wrong}") == [("key", key)]
    text = f"a token={'f' * 20} b"
    assert secrets.redact(text, secrets.find_secrets(text)) == "a [SECRET] b"


@pytest.mark.parametrize("end", ["\n", "\\n", "\\r\\n", "\\\\n"])
def test_private_keys_between_lines(end):
    """The key is made up for the test."""
    data = base64.b64encode(bytes([0x30, 6 * 18]) + (bytes([2, 16]) + b"\xff" * 16) * 6).decode()
    key = end.join(["-----BEGIN RSA PRIVATE KEY-----", data[:64], data[64:], "-----END RSA PRIVATE KEY-----"])
    text = f'{{"key": "{key}{end}"}}'
    assert [text[s.start : s.end] for s in secrets.find_secrets(text) if s.kind == "key"] == [key]
    slashes = text.replace("/", "\\/")
    assert [s.kind for s in secrets.find_secrets(slashes) if s.kind == "key"] == ["key"]


def test_private_keys_in_hex_of_either_case():
    """The key is made up for the test."""
    key = (bytes([0x30, 6 * 10]) + (bytes([2, 8]) + b"\x1a" * 8) * 6).hex()
    for text in (key, key.upper(), key[:40].upper() + key[40:], "A" + key):
        found = [s for s in secrets.find_secrets(f"key {text}.") if s.kind == "key"]
        assert [s.end - s.start for s in found] == [len(key)]
        assert secrets.redact(f"key {text}.", found) in ("key [SECRET].", "key A[SECRET].")


def test_secret_rows(spark):
    rows = frame(spark, [(1, "a token=abcdefabcdefabcdef"), (1, "a token=abcdefabcdefabcdef"), (2, None), (3, "")])
    assert sorted((r.doc_id, len(r.secrets)) for r in secrets.scan_secrets(rows).collect()) == [(1, 2), (1, 2), (2, 0), (3, 0)]
    assert sorted((r.doc_id, r.text, r.band) for r in secrets.mask_secrets(rows).where("text > ''").collect()) == [(1, "a [SECRET]", 2)] * 2


def test_licenses(spark):
    texts = ["Foo.\nReleased under the MIT License.\nBar", "Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "my driver's license", None, ""]
    found = {r.doc_id: [n.license for n in r.notices] for r in licenses.scan_licenses(frame(spark, enumerate(texts))).collect()}
    assert found == {0: ["MIT"], 1: ["CC-BY-4.0"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: []}


@pytest.mark.parametrize("first, expected", [("All rights reserved.", "proprietary"), ("Released under the MIT License.", "MIT")])
def test_licenses_beside_another_notice(first, expected):
    text = f"{first} This work is licensed under a Creative Commons Attribution 4.0 International License."
    assert [n.license for n in licenses.find_notices(text)] == [expected, "CC-BY-4.0"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Released under the ISC License.", ["ISC"]),
        ("Released under the Sample License.", []),
        ("Licensed under CC BY 3.0.", ["CC-BY-3.0"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("Distributed under the MIT license.", ["MIT"]),
        ("This work is licensed under the GNU General Public License v2.0.", ["GPL-2.0"]),
        ("Released under the GPLv3.", ["GPL-3.0"]),
        ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
        ("SPDX-License-Identifier: (GPL-2.0-only OR Apache-2.0)", ["GPL-2.0-only", "Apache-2.0"]),
        ("License: MIT", ["MIT"]),
        ("License: Apache License 2.0", ["Apache-2.0"]),
        ("License: see below", []),
        ("BSD 3-Clause License", ["BSD-3-Clause"]),
        ("Apache 2.0 license", ["Apache-2.0"]),
        ("Dual licensed under the MIT and GPL licenses", ["MIT OR GPL-1.0-or-later"]),
        *(
            (
                f"This {subject} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
                f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
                [expected],
            )
            for subject, name, version, expected in [
                ("program", "General Public License", "2", "GPL-2.0"),
                ("program", "General Public License", "3", "GPL-3.0"),
                ("library", "Lesser General Public License", "2.1", "LGPL-2.1"),
                ("program", "Lesser General Public License", "3", "LGPL-3.0"),
                ("library", "Library General Public License", "2", "LGPL-2.0"),
                ("program", "Affero General Public License", "3", "AGPL-3.0"),
            ]
        ),
    ],
)
def test_licenses_are_told_apart_by_name_and_version(text, expected):
    assert [n.license for n in licenses.find_notices(text)] == expected


def test_every_license_wording_is_found():
    for name, wordings in licenses.WORDINGS.items():
        for wording in wordings:
            text = f"Read me first.\n\n{wording}\n\nThanks to all who helped."
            assert [n.license for n in licenses.find_notices(text)] == [name]


@pytest.mark.parametrize("name", ["BSD-2-Clause", "BSD-3-Clause"])
def test_size_reduction_ranks_full_license_texts(monkeypatch, name):
    """Edited full texts also hold, word for word, the opening that all versions share."""
    text = licenses.WORDINGS[name][-1].replace("COPYRIGHT HOLDER", "SAMPLE COMPANY").replace("copyright holder", "Sample Company")
    (notice,) = licenses.find_notices(text)
    assert notice.license == name and notice.differences > 0 and notice.end - notice.start > 0.9 * len(text)
    monkeypatch.setattr(licenses, "compressed_size", lambda block, wording=None: 1 if wording else 2)
    assert licenses.find_notices(text)[0].license == "BSD"


def test_toxicity_tolerates_altered_insults(spark):
    """Sentences of neutral words; the toxic ones hold an insult."""
    draw = random.Random(8)
    neutral = "table window river green walking slowly paper under music garden stone bread yellow morning".split()
    sentence = lambda *more: " ".join(draw.sample([*draw.choices(neutral, k=12), *more], 12 + len(more)))
    insults = ["idiot", "worthless", "disgusting"]
    toxic = np.arange(600) % 3 == 0
    model = toxicity.fit([sentence(*([draw.choice(insults)] * int(t))) for t in toxic], toxic.astype(int))
    texts = [sentence("idiot"), sentence("wor-th-less"), sentence("i d i o t"), sentence("disgustting"), sentence(), "", None]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, enumerate(texts)), model).collect()}
    assert min(scores[k] for k in range(4)) > 0.7 and max(scores[k] for k in range(4, 7)) < 0.3


def test_landmarks_count_equal_texts_once():
    """One toxic text has many copies; its own words do not crowd out an insult that many texts hold."""
    copied = " ".join(f"{a}{b}word" for a in "abcdefghij" for b in "klmnopqrst")
    texts = [copied] * 300 + [f"idiot number {k}" for k in range(30)] + [f"friend number {k}" for k in range(300)]
    assert toxicity.choose_landmarks(texts, np.array([1] * 330 + [0] * 300)) == ["idiot"]
