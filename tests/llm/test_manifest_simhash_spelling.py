"""The manifest, the SimHash groups and the spelling variants against brute-force versions.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trialframe.llm import anchor_simhash, spelling
from trialframe.llm.anchor_simhash import fingerprint, similar_codes, simhash_groups, windows
from trialframe.llm.manifest import append_log, fold, log_positions, merkle_manifest, row_digest
from trialframe.llm.spelling import spelling_variants

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, rank int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reduce_level(nodes):
    return [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]


def root_of(nodes):
    while len(nodes) > 1:
        nodes = reduce_level(nodes)
    return nodes[0]


def siblings(nodes, i):
    found = []
    while len(nodes) > 1:
        if (i ^ 1) < len(nodes):
            found.append(nodes[i ^ 1])
        nodes, i = reduce_level(nodes), i >> 1
    return found


def groups_of(ids, linked):
    group = {i: i for i in ids}
    while True:
        moved = False
        for a, b in linked:
            low = min(group[a], group[b])
            for x in (a, b):
                if group[x] != low:
                    group[x], moved = low, True
        if not moved:
            return group


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 11, 16, 21])
def test_log_positions_are_those_of_the_log(leaves):
    height = (leaves - 1).bit_length() + (leaves == 8)
    digests = [f"{i:064x}" for i in range(leaves)]
    log = append_log(digests, height)
    level_nodes, total = digests, 0
    for level in range(height + 1):
        at = log_positions(np.array(level), np.arange(len(level_nodes)), leaves)
        assert [log[p] for p in at] == level_nodes
        total += len(level_nodes)
        level_nodes = reduce_level(level_nodes)
    assert len(log) == total


@pytest.mark.parametrize("height", [1, 3, 10])
def test_manifest_roots_and_proofs(spark, height):
    rng = random.Random(height)
    rows = [(i * 3, rng.choice(["naïve", "", None, "x" * 3000, "a\nb"]), lang, None, i, "clash", 9)
            for i, lang in enumerate(["en"] * 37 + [None] * 4 + ["de"] + ["fr"] * 16)]
    rng.shuffle(rows)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    altered = row_digest(["doc_id", "source", "lang", F.col("n_chars") + 1, "text"])
    made = merkle_manifest(docs, columns, carry={"altered": altered}, height=height)
    got = {r["doc_id"]: r for r in made.select("*", fold("leaf", "path").alias("up"), fold("altered", "path").alias("bad")).collect()}

    def leaf(r):
        values = [r[0], r[3], r[2], r[4], r[1]]
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    trees = {}
    for r in sorted(rows):
        trees.setdefault(r[2], []).append((r[0], leaf(r)))
    order = sorted(trees, key=lambda lang: (lang is not None, lang or ""))
    subroots = [root_of([d for _, d in trees[lang]]) for lang in order]
    assert len(got) == len(rows)
    for place, lang in enumerate(order):
        digests = [d for _, d in trees[lang]]
        for i, (doc, digest) in enumerate(trees[lang]):
            r = got[doc]
            assert (r["leaf"], r["subroot"], r["root"]) == (digest, subroots[place], root_of(subroots))
            proof = [s["digest"] for s in r["path"] if s["digest"] is not None]
            assert proof == siblings(digests, i) + siblings(subroots, place)
            assert r["up"] == r["root"] != r["bad"]


def test_manifest_of_odd_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert merkle_manifest(empty, ["doc_id", "text"]).collect() == []
    # repeated rows and null ids are leaves like any others
    rows = [(1, "a", None, None, 1, None, None)] * 2 + [(None, "b", None, None, 1, None, None)]
    got = merkle_manifest(spark.createDataFrame(rows, DOCS), ["doc_id", "text"]).collect()
    leaves = [sha("-", "1:b"), sha("1:1", "1:a"), sha("1:1", "1:a")]
    assert {r["root"] for r in got} == {root_of(leaves)} and sorted(r["leaf"] for r in got) == sorted(leaves)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "One", "É a\x0bb\x1cc", "w " * 70_000, " ".join(f"W{rng.randrange(50)}" for _ in range(500))]
    assert [fingerprint(t and t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]
    # Spark's own hash is the same function
    assert spark.sql("SELECT xxhash64('a b c d')").first()[0] % 2**64 == fingerprint(b"A b c d")


@pytest.mark.parametrize("most", [1, 4, 7])
def test_similar_codes_miss_nothing(spark, most, monkeypatch):
    assert len(windows(most)) == most + 1 and sum(w for _, w in windows(most)) == 128
    rng = random.Random(most)
    codes = {0, 2**64 - 1}
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(12):
            codes.add(code)
            for bit in rng.sample(range(64), rng.randint(1, most + 1)):
                code ^= 1 << bit
    codes = sorted(codes)
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    linked = [(a, b) for i, a in enumerate(codes) for b in codes[:i] if (a ^ b).bit_count() <= most]
    expected = groups_of(codes, linked)
    for crowd in (4096, 1):
        monkeypatch.setattr(anchor_simhash, "MOST_AT_ANCHOR", crowd)
        links = similar_codes(spark.createDataFrame([(c,) for c in signed], "code long").repartition(3), most).collect()
        assert all((r["a"] % 2**64 ^ r["b"] % 2**64) for r in links)
        got = groups_of(codes, [(r["a"] % 2**64, r["b"] % 2**64) for r in links])
        assert got == expected


def test_simhash_groups(spark):
    rng = random.Random(8)
    base = [f"word{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", "short text", "Short  TEXT"]
    for _ in range(60):
        if rng.random() < 0.1:
            base = [f"word{rng.randrange(900)}" for _ in range(400)]
        base = base[:]
        base[rng.randrange(400)] = "changed"
        texts.append(" ".join(base))
    rows = [(100 - i, t, None, None, 1, "clash", 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, 1, None, None)], DOCS).repartition(3)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups(docs).collect()}
    codes = {r[0]: plain_fingerprint(r[1]) for r in rows}
    linked = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 4]
    assert len(linked) > 20
    groups = groups_of(codes, linked)
    assert got == {i: (f"{c:016x}", groups[i]) for i, c in codes.items()}
    assert simhash_groups(docs.where("false")).collect() == []


def test_spelling_variants(spark, monkeypatch):
    rng = random.Random(2)
    letters = "abcéÿ"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 9))) for _ in range(60)]
    for _ in range(200):
        w = rng.choice(words)
        i = rng.randrange(len(w))
        words.append(rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice(letters) + w[i:], w[:i] + rng.choice(letters) + w[i + 1 :]]))
    texts = [None, "", "123 Āabcdefg", "q" * 5000]
    for w in words:
        texts.append((rng.choice([w, w.replace("a", "A")]) + rng.choice([" ", "1", "\n", "ā"])) * rng.choice([1, 3, 6, 40, 300, 4000]))
    plain = re.compile("[a-zÀ-ÿ]+")
    counts = Counter(w for t in texts if t for w in plain.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert any(root(w) != v for w, v in form.items())
    expected = {w: (form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}
    docs = spark.createDataFrame([(i, t, None, None, 1, "clash", 3) for i, t in enumerate(texts)], DOCS).repartition(3)
    for block in (2048, 3):
        monkeypatch.setattr(spelling, "BLOCK", block)
        got = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}
        assert got == expected
    assert spelling_variants(docs.where("false")).collect() == []
