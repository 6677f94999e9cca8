"""Corpus jobs against brute force: what they add to the operators' results, over small tables written here."""

import hashlib
import random
import zlib
from itertools import groupby, takewhile

import pytest

from tidemark.llm import jobs

HEX = "0123456789abcdef"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
VALUE = UPPER + UPPER.lower() + "+/_.=-"
digest = lambda parts: hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture
def save(spark, scratch):
    """Writes a table of the source folder and returns the folder."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def plain_words(text):
    """Runs of ASCII letters, digits and characters beyond ASCII, in lower case."""
    kept = lambda c: "0" <= c <= "9" or "a" <= c <= "z" or ord(c) > 0x7F
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return ["".join(run) for inside, run in groupby(lowered, kept) if inside]


def test_benchmark_contamination_matches_all_windows(spark, save):
    draw = random.Random(31)
    sentence = lambda n: " ".join(draw.choice(["Oak", "elm", "ÄSH", "fir2", "yew"]) for _ in range(n))
    items = [(k, sentence(draw.choice([1, 3, 9, 10, 11, 25]))) for k in range(40)] + [(40, None), (41, "?!"), (7, sentence(12))]
    texts = [sentence(draw.randint(0, 60)) for _ in range(60)]
    texts = [f"{t}, {draw.choice(items)[1]}; {sentence(4)}" if k % 3 == 0 else t for k, t in enumerate(texts)]
    documents = [*enumerate(texts), (60, None), (61, ""), (62, "... --")]
    save("benchmark", items, "item_id long, text string")
    found = {r.doc_id: r for r in jobs.benchmark_contamination(spark, save("documents", documents, "doc_id long, text string")).collect()}
    assert len(found) == len(documents)
    for i, text in documents:
        held, hit, ids = plain_words(text), set(), set()
        for item, wording in items:
            words = plain_words(wording)
            size = min(10, len(words))
            windows = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
            for k in range(len(held) - size + 1):
                if tuple(held[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.add(str(item))
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(held), len(hit), len(ids), digest(sorted(ids)), bool(hit))
    assert 0 < sum(r.contaminated for r in found.values()) < len(found)


def plain_secrets(text):
    """Assigned values, access key ids and hexadecimal strings, by reading on from every character."""
    run = lambda at, letters: len(list(takewhile(letters.__contains__, text[at:])))
    out, at = [], 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at : at + len(n)].lower() == n), "")
        end = at + len(name)
        end += text[end : end + 1] in ("'", '"')
        end += run(end, " ")
        sign = text[end : end + 1] in (":", "=")
        end += 1 + run(end + 1, " ")
        end += text[end : end + 1] in ("'", '"')
        size = run(end, VALUE)
        if name and sign and size:
            out += [(at, 0, "assign", end + size)] * (size >= 12)
            at = end + size
        else:
            at += 1
    for kind, start, letters, least in ((1, "AKIA", UPPER, 18), (2, "", HEX, 16)):
        at = 0
        while at < len(text):
            size = run(at, letters) if text.startswith(start, at) else 0
            out += [(at, kind, ("access", "hex")[kind - 1], at + size)] * (size >= least)
            at += max(size, 1)
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def test_document_secrets_match_a_plain_reading(spark, save):
    """All credentials are made up of random characters for the test."""
    draw = random.Random(32)
    some = lambda letters, low, high: "".join(draw.choices(letters, k=draw.randint(low, high)))
    parts = [
        lambda: draw.choice(["password", "Passwd", "SECRET", "token", "api_key", "apikey", "toke"]) + draw.choice(["=", ": ", "' = '", '":"', " "]) + some(VALUE.replace("=", ""), 9, 15),
        lambda: "AKIA" + some(UPPER, 11, 17),
        lambda: some(HEX, 13, 20),
        lambda: draw.choice([" ", "é ", "\n", "𝒳 ", "x", ""]),
    ]
    texts = ["".join(draw.choice(parts)() for _ in range(draw.randint(1, 12))) for _ in range(300)]
    documents = [*enumerate(texts), (300, None), (301, "")]
    found = {r.doc_id: r for r in jobs.document_secrets(spark, save("documents", documents, "doc_id long, text string")).collect()}
    assert len(found) == len(documents)
    for i, text in documents:
        spans = plain_secrets(text or "")
        r = found[i]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex"))
        written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert r.base_sha256 == digest(written) and set(written) <= set(r.spans.split(",") if r.spans else [])
    assert min(sum(r[c] for r in found.values()) for c in ("n_assign", "n_access", "n_hex")) > 20


def test_toxicity_is_judged_on_documents_left_out_of_training(spark, save):
    """Sentences of neutral words; the toxic ones hold an insult."""
    draw = random.Random(33)
    neutral = "table window river green walking slowly paper under music garden stone bread yellow morning".split()
    toxic = [k % 3 == 0 for k in range(600)]
    texts = [" ".join([*draw.choices(neutral, k=10), *(["idiot"] if t else [])]) for t in toxic]
    save("labels", [(k, int(t)) for k, t in enumerate(toxic)], "doc_id long, toxic int")
    folder = save("documents", [*enumerate(texts), (600, None), (601, "")], "doc_id long, text string")
    found = jobs.document_toxicity(spark, folder).collect()
    assert len(found) == 602
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for r in found)
    assert all(r.predicted == toxic[r.doc_id] for r in found if r.held_out and r.doc_id < 600)
