"""The corpus operators against brute-force versions, on small tables with odd rows.

All texts are made up for the tests.
"""

import math
import random
import tracemalloc
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, drop_test_text, keep_known_languages, keep_one_of_each_group, mix_sources
from trialframe.llm.components import components
from trialframe.llm.language_mix import fit_languages, identify_languages
from trialframe.llm.mixing import training_mix
from trialframe.llm.neural_lm import score_texts, vocabulary
from trialframe.llm.parity_join import _differences, _pairs_by_difference, near_duplicates
from trialframe.llm.perspectives import rotate_perspectives
from trialframe.llm.phrase_index import contamination, phrase_matches
from trialframe.llm.quality_neighbours import fit_neighbours, score_quality
from trialframe.llm.repeats import _phrases, remove_repeats
from trialframe.llm.revisits import canonical_url, resolve_revisits
from trialframe.llm.topk_products import top_products
from trialframe.sources.paths import OUTPUT_DIR_CONF

DOCS = "doc_id long, text string, lang string, source string, id int, n long"


def corpus(seed=3, n=60):
    """Random texts with copies, edited copies, shared passages, inner repeats and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeXé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", "   \n", "one", "two words", "z" * 700, "ab" * 300]
    for _ in range(n):
        kind, base = rng.random(), " ".join(word() for _ in range(rng.randint(3, 120)))
        if kind < 0.2:
            base = rng.choice([t for t in texts if t])
        elif kind < 0.5:
            words = rng.choice([t for t in texts if t]).split(" ")
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(len(words))] = word()
            base = " ".join(words)
        elif kind < 0.7:
            base = f"{base} {passage} {base[:150]}"
        texts.append(base)
    return texts


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Columns ``id`` and ``n`` clash with names that the operators use inside."""
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", None, None, 1, 1)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").split()


def groups_of_all_pairs(texts, size, percent):
    """Number of shingles and smallest reachable id of every text, from all pairs."""
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group, links = list(range(len(sets))), []
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                links.append((a, b))
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (2, 60), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, nothing, texts, size, percent):
    found = {r[0]: (r[1], r[2]) for r in near_duplicates(documents, shingle=size, percent=percent).collect()}
    assert found == groups_of_all_pairs(texts, size, percent)
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_in_large_groups_of_variants(spark, seed):
    """Most variants are too far from the centre of their group, and some of these are close to each other."""
    rng = random.Random(seed)
    texts = []
    for _ in range(2):
        family = [[f"w{rng.randrange(10**6)}" for _ in range(150)]]
        for _ in range(110):
            # Edits of the first text, or of an earlier variant.
            words_ = list(family[0] if rng.random() < 0.5 else rng.choice(family))
            for _ in range(rng.randint(1, 9)):
                words_[rng.randrange(len(words_))] = f"w{rng.randrange(10**6)}"
            family.append(words_[: rng.randint(120, 150)])
        texts += [" ".join(w) for w in family]
    rng.shuffle(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r[0]: (r[1], r[2]) for r in near_duplicates(documents).collect()}
    expected = groups_of_all_pairs(texts, 5, 80)
    assert found == expected
    assert 20 < len({group for _, group in expected.values()}) < len(texts) - 20


def test_variants_that_share_a_few_edits_are_not_paired(spark):
    """Each variant has 14 of the same 480 edits, so many have one in common; a few have a close copy."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(160)]
    texts = [base]
    for i in range(120):
        edits = {k: f"x{k}-{rng.randrange(3)}" for k in rng.sample(range(160), 14)}
        texts.append([edits.get(k, w) for k, w in enumerate(base)])
        if i % 10 == 0:
            texts.append([*texts[-1][:-1], f"end{i}"])
    texts = [" ".join(t) for t in texts]
    around = spark.createDataFrame([(i, 0, t, texts[0]) for i, t in enumerate(texts) if i], "a long, b long, text_a string, text_b string")
    schema = "id long, centre long, excess long, far boolean, least_near long, least_far long, differ array<long>"
    differences = around.mapInArrow(_differences(5, 80), schema)
    pairs = {tuple(r) for r in _pairs_by_difference(differences, around.select(F.col("a").alias("id"), F.col("a").alias("part")), 80).collect()}
    sets = [{tuple(t.split()[i : i + 5]) for i in range(156)} for t in texts]
    similar = {(a, b) for b in range(1, len(sets)) for a in range(1, b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) >= 12
    assert similar <= pairs
    assert len(pairs) < len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(tuple(r) for r in components(links).collect())
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_removed_repeats_equal_brute_force(documents, nothing, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        keep = [True] * len(data)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                keep[s : s + 100] = [False] * 100
            seen.add(data[s : s + 100])
        expected[i] = (len(data), bytes(b for b, k in zip(data, keep, strict=True) if k))
    rows = remove_repeats(documents).collect()
    assert {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in rows} == expected
    assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_bytes"] - len(r["kept"]) for r in rows)
    assert remove_repeats(nothing).count() == 0


def test_contamination_equals_brute_force(spark, documents, nothing, texts):
    letters = lambda t: "".join(c.lower() if c.isascii() and c.isalnum() else c if not c.isascii() else " " for c in t or "").split()
    long = [t for t in texts if t and len(letters(t)) > 30]
    items = {1: " ".join(letters(long[0])[5:25]), 2: "two WORDS", 3: "", 4: None, 5: " ".join(letters(long[1])[:13]), 6: "never seen"}
    table = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    expected = {}
    for i, t in enumerate(texts):
        w, hit, found = letters(t), set(), []
        for item, text in items.items():
            q = letters(text)
            size = min(13, len(q))
            phrases = {tuple(q[a : a + size]) for a in range(len(q) - size + 1)} if q else set()
            places = [a for a in range(len(w) - size + 1) if size and tuple(w[a : a + size]) in phrases]
            hit.update(p for a in places for p in range(a, a + size))
            found += [item] * bool(places)
        expected[i] = (len(w), len(hit), found)
    for gap in (0, 2):
        assert {r[0]: (r[1], r[2], r[3]) for r in contamination(documents, table, gap=gap).collect()} == expected
    assert sum(bool(e[2]) for e in expected.values()) >= 3
    assert contamination(nothing, table).count() == 0
    assert contamination(documents, table.limit(0)).where("n_hit > 0").count() == 0


def test_proximity_matches_allow_small_gaps(spark):
    item = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, item.replace("w6", "other"))], "id long, text string")
    found = phrase_matches(docs, spark.createDataFrame([(1, item)], "item long, text string")).collect()
    assert [(r["first"], r["last"], r["words"], r["kind"]) for r in found] == [(0, 14, 14, "proximity")]


def test_proximity_matches_of_short_items(spark):
    texts = {1: [f"w{i}" for i in range(13)], 2: [f"v{i}" for i in range(13)], 3: ["x0", "x1", "x2", "x3"]}
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "item_id long, text string")
    one = ["other" if i == 6 else w for i, w in enumerate(texts[1])]
    most = [w if i % 3 == 0 else "other" for i, w in enumerate(texts[2])]
    rows = [(1, one), (2, most), (3, ["x0", "other", "other", "x3"]), (4, [*texts[1], *most]), (5, ["w0", *["other"] * 3, *texts[1][4:]])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"], r["near_items"]) for r in contamination(docs, items).collect()}
    assert found == {1: (0, [], [1]), 2: (0, [], [2]), 3: (0, [], [3]), 4: (13, [1], [2]), 5: (0, [], [])}


def test_mix_meets_targets_and_follows_the_schedule(spark, documents, nothing, texts):
    plan = [("s0", 0.0, 1.0, 5.0), ("s1", 0.0, 0.5, 0.0), ("s1", 0.5, 1.0, 4.0), ("s2", 0.0, 1.0, 0.01)]
    schedule = spark.createDataFrame(plan, "source string, start double, end double, weight double")
    rows = training_mix(documents, schedule).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words(t)) for i, t in enumerate(texts)}
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"]
        assert all(c["position"] >= 0.5 for c in r["copies"] if r["source"] == "s1")
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(len(words(t)) for t in texts))
    first = [r["copies"][0]["position"] for r in rows if r["copies"]]
    assert first == sorted(first)
    assert rows == training_mix(documents.repartition(5), schedule).collect()
    assert training_mix(nothing, schedule).count() == 0


def test_top_products_equal_all_products(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-9, 9) * 10 ** rng.randint(0, 3) for _ in range(6)]) for i in range(300)]
    rows += [(300, None), (301, [1, None]), (302, [5]), (303, rows[0][1]), rows[4], (None, [1])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    known = {i: v for i, v in rows if i is not None and v and None not in v}
    expected = []
    for q in range(0, 304, 50):
        if q in known:
            scored = sorted((-sum(a * b for a, b in zip(known[q], v, strict=False)), i) for i, v in known.items() if i != q)
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:10], 1)]
    for block in (2, 4096):
        found = top_products(vectors, F.col("id") % 50 == 0, query_block=block)
        assert sorted(map(tuple, found.collect())) == expected
    assert top_products(vectors.limit(0), F.col("id") == 0).count() == 0


def test_top_products_when_a_task_reads_short_vectors_first(spark):
    rng = random.Random(6)
    # The short vectors make the larger files, which Spark puts first.
    rows = [(i, [10**6 + i] + [0] * 30) for i in range(200)]
    rows += [(i, [rng.randint(-99, 99) for _ in range(31)]) for i in range(200, 400)]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.files.minPartitionNum": "1",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = top_products(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") == 0, k=3).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert [(r["rank"], r["vec_id"]) for r in sorted(found)] == [(1, 199), (2, 198), (3, 197)]


def test_languages_on_held_out_text(spark, nothing):
    rng = random.Random(2)
    say = lambda signs, n: " ".join("".join(rng.choice(signs) for _ in range(5)) for _ in range(n))
    rows = [(i, say("abcde" if i % 2 else "vwxyz", 30), "first" if i % 2 else "second") for i in range(60)]
    model = fit_languages(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    odd = [(97, None, None), (98, "12 ?!", None), (99, f"{say('abcde', 60)} {say('vwxyz', 40)}", None)]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(rows[40:] + odd, "doc_id long, text string, score string"), model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[40:])
    assert [found[i]["lang_pred"] for i in (97, 98)] == ["und", "und"]
    assert found[99]["languages"] == pytest.approx({"first": 0.6, "second": 0.4}, abs=0.05)
    assert identify_languages(nothing, fit_languages(nothing)).count() == 0
    assert identify_languages(spark.createDataFrame([("x",)], "text string"), fit_languages(nothing)).first()["lang_pred"] == "und"


def mixed_languages(rng, sizes):
    """Made-up languages with five letters each: 20 texts of each one, and one text of them all."""
    say = lambda signs, n: " ".join("".join(rng.choice(signs) for _ in range(5)) for _ in range(n))
    signs = dict(zip(("l1", "l2", "l3", "l4", "l5"), ("abcde", "fghij", "klmno", "pqrst", "uvwxy"), strict=True))
    rows = [(i, say(s, 30), name) for i, (name, s) in enumerate([*signs.items()] * 20)]
    return rows, " ".join(say(signs[name], n) for name, n in sizes.items())


def test_every_language_of_a_long_mixture_is_found(spark):
    sizes = {"l1": 80, "l2": 60, "l3": 40, "l4": 20}
    rows, mixture = mixed_languages(random.Random(7), sizes)
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = identify_languages(spark.createDataFrame([(1, mixture)], "doc_id long, text string"), model).first()
    assert found["languages"] == pytest.approx({name: n / 200 for name, n in sizes.items()}, abs=0.03)


def test_pipeline_keeps_mixtures_of_known_languages(spark):
    rows, mixture = mixed_languages(random.Random(8), {"l1": 40, "l2": 30, "l3": 30})
    docs = spark.createDataFrame([*rows, (1000, mixture, None), (1001, "12 ?!", None)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(100), 1000}


def test_pipeline_trims_only_characters_broken_by_a_cut(spark):
    # The signs around the passage share a byte, so the cuts in the second text fall within them.
    rng = random.Random(9)
    passage = "".join(rng.choice("abcdefgh") for _ in range(150))
    texts = {1: f"\ufffd one \u00e9{passage}\u00e9 end \u00c5", 2: f"\ufffd two \u0129{passage}\u00e8\ufffd", 3: f"x\u00e9{passage}\u00e9y\ufffd", 4: "\ufffd"}
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: r["text"] for r in cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: texts[1], 2: "\ufffd two \ufffd", 3: "xy\ufffd", 4: "\ufffd"}


def test_quality_on_held_out_text(spark):
    rng = random.Random(4)
    good = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(40))
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(90)]
    model = fit_neighbours(spark.createDataFrame(rows[:60], "id long, text string, label int"))
    found = {r["id"]: r["score"] for r in score_quality(spark.createDataFrame([(i, t) for i, t, _ in rows[60:]] + [(98, None), (99, "")], "id long, text string"), model).collect()}
    assert all((found[i] > 0.5) == bool(label) for i, _, label in rows[60:])
    assert found[98] == found[99] == pytest.approx(model.prior)
    empty = fit_neighbours(spark.createDataFrame([], "id long, text string, label int"))
    assert score_quality(spark.createDataFrame([(1, "a text")], "id long, text string"), empty).first()["score"] == 0.5


def test_language_model_is_normalised_and_beats_single_words(spark):
    rng = random.Random(5)
    say = lambda: " ".join(x for _ in range(30) for x in rng.choice([("red", "apple"), ("blue", "sky"), ("old", "tree")]))
    train = spark.createDataFrame([(i, say()) for i in range(300)], "id long, text string")
    tests = {1: say(), 2: None, 3: "unseen words"}
    found = {r["id"]: r for r in score_texts(spark.createDataFrame(list(tests.items()), "id long, text string"), train).collect()}
    counts = Counter(w for r in train.collect() for w in [*r["text"].split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, text in tests.items():
        w = [*words(text), None]
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in w)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["train_tokens"] == total
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(w), sum(counts[x] > 0 for x in w))
    assert found[1]["score"] > found[1]["base_score"]
    # The chances of every first word, and of one that was never seen, add up to at most one.
    firsts = [(i, w) for i, w in enumerate(sorted(x for x in counts if x))]
    single = {r["id"]: 10 ** r["score"] for r in score_texts(spark.createDataFrame(firsts, "id long, text string"), train).collect()}
    assert 0 < sum(single.values()) <= 1


def test_word_model_learns_context_and_grows(spark):
    rng = random.Random(9)
    # Both words of a pair end alike, so only the context tells which second word follows.
    pairs = [("coast", "mist"), ("forest", "rust"), ("feast", "toast"), ("artist", "dust")]
    say = lambda: " ".join(x for _ in range(40) for x in rng.choice(pairs))
    train = spark.createDataFrame([(i, say()) for i in range(400)], "id long, text string")
    texts = spark.createDataFrame([(1, "coast mist forest rust"), (2, "coast rust forest mist")], "id long, text string")
    found = {r["id"]: r["score"] for r in score_texts(texts, train).collect()}
    assert found[1] > found[2] + 1
    for kinds in (100, 10_000):
        counts = spark.range(kinds).selectExpr("id AS word", "cast(id % 63 + 1 AS int) AS ending", "1 + id % 9 AS n")
        words = vocabulary(counts, known=50)
        assert words.alone[1:].sum() == 2 * kinds**0.5
        assert words.sums.sum() == words.tokens and words.kinds.sum() == words.distinct == kinds


def test_perspectives_mask_only_the_speaker(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|end|>"), (1, 2, "Bob", "Hello"), (1, 3, "Ann", None), (1, 4, None, "noise"), (None, 1, "Ann", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, speaker string, text string")
    found = {r["perspective"]: r for r in rotate_perspectives(turns).collect()}
    assert set(found) == {"Ann", "Bob"}
    trained = {name: [r["text"][s["start"] : s["end"]] for s in r["mask"]] for name, r in found.items()}
    assert trained == {"Ann": ["Hi < |end| ><|end|>\n", "<|end|>\n"], "Bob": ["Hello<|end|>\n"]}
    assert "<|user name=Ann|>\n" in found["Bob"]["text"] and "<|system|>\nBe kind." in found["Bob"]["text"]
    parts = rotate_perspectives(turns, turns_per_part=2).collect()
    assert {(r["part"], r["perspective"]): len(r["mask"]) for r in parts} == {
        (0, "Ann"): 1, (1, "Ann"): 1, (2, "Ann"): 0, (0, "Bob"): 0, (1, "Bob"): 1, (2, "Bob"): 0
    }
    for name in found:
        assert "".join(r["text"] for r in sorted(parts) if r["perspective"] == name) == found[name]["text"]
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    ok = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nETag: \"%s\"\r\nExpires: never"
    no = "HTTP/1.1 304 Not Modified\r\nContent-Type: none\r\nExpires: soon\r\n%s"
    day = lambda d: datetime(2024, 1, d)
    rows = [
        ("a", "response", "http://www.Site.org/p/?b=2&a=1&utm_source=x", day(1), ok % "1", b"one"),
        ("b", "response", "https://site.org/p?a=1&b=2#top", day(5), ok % "2", b"two"),
        ("c", "revisit", "http://site.org/p?a=1&b=2", day(3), no % 'ETag: W/"1"', None),
        ("d", "revisit", "http://site.org/p?a=1&b=2", day(9), no % 'ETag: "1"', None),
        ("e", "revisit", "http://site.org/p?a=1&b=2", day(1), no % "", None),
        ("f", "revisit", None, day(9), None, None),
    ]
    schema = "record_id string, record_type string, target_uri string, captured_at timestamp, http_header string, payload binary"
    captures = spark.createDataFrame([*rows, rows[2]], schema)
    for slices in (1, 4):
        found = {r["record_id"]: r for r in resolve_revisits(captures, slices).collect()}
        assert {k: (r["status"], r["source_id"]) for k, r in found.items()} == {
            "c": ("resolved", "a"), "d": ("mismatch", "b"), "e": ("no-response", None), "f": ("no-response", None)
        }
        assert bytes(found["c"]["payload"]) == b"one" and found["d"]["payload"] is None
        assert dict(found["c"]["headers"]) == {"content-type": "text/html", "expires": "soon", "etag": 'W/"1"'}
    assert resolve_revisits(captures.limit(0)).count() == 0
    urls = spark.createDataFrame([("HTTP://WWW2.A.com:80/x/?ref=1",), ("a.com/x",)], "u string").select(canonical_url("u"))
    assert {r[0] for r in urls.collect()} == {"a.com/x"}


def test_pipeline_drops_text_in_unlearned_scripts_and_keeps_other_columns(spark):
    rows, mixture = mixed_languages(random.Random(10), {"l1": 40, "l2": 30})
    texts = [*[(i, t, lang) for i, t, lang in rows], (1000, mixture, None), (1001, "привет как твои дела сегодня", None)]
    docs = spark.createDataFrame(
        [(i, t, lang, "mine", {"a": 1}, 7.5) for i, t, lang in texts],
        "doc_id long, text string, lang string, score string, languages map<string, int>, fit double",
    )
    kept = {r["doc_id"]: r for r in keep_known_languages(spark, docs, "").collect()}
    assert set(kept) == {*range(100), 1000}
    assert kept[1000]["lang"] == "l1" and all(tuple(r)[3:] == ("mine", {"a": 1}, 7.5) for r in kept.values())


def test_pipeline_mix_with_a_source_without_words(spark):
    rows = [(i, "one two three", "a", 5) for i in range(10)] + [(i, t, "b", 5) for i, t in enumerate([None, "", " \n"], 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position int")
    found = mix_sources(spark, docs, "").collect()
    assert found == sorted(found, key=lambda r: (r["position"], r["doc_id"]))
    assert {r["doc_id"] for r in found} == set(range(10)) and all(0 <= r["position"] <= 1 for r in found)
    # 150% of 30 words, all from the only source that has any
    assert sum(r["words"] for r in found) == 45


def test_matches_in_a_text_of_several_megabytes(spark):
    rng = random.Random(12)
    item = [f"w{rng.randrange(10**6)}" for _ in range(20)]
    filler = [f"f{rng.randrange(1000)}" for _ in range(400_000)]
    gapped = item[:6] + ["x", "y"] + item[8:]
    text = " ".join(filler[:300_000] + item + filler[300_000:] + gapped)
    docs = spark.createDataFrame([(1, text), (2, "short")], "id long, text string")
    found = {tuple(r) for r in phrase_matches(docs, spark.createDataFrame([(1, " ".join(item))], "item long, text string")).collect()}
    assert found == {(1, 1, 300_000, 300_019, 20, "phrase"), (1, 1, 400_020, 400_039, 18, "proximity")}


def test_scratch_tables_do_not_outlast_an_operator(spark, tmp_path):
    texts = [" ".join(f"w{(i // 2) * 50 + k}" for k in range(40)) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    before = spark.conf.get(OUTPUT_DIR_CONF, None)
    left = {}
    try:
        for name, run in {
            "near": lambda: near_duplicates(docs),
            "repeats": lambda: remove_repeats(docs),
            "mix": lambda: mix_sources(spark, docs, ""),
        }.items():
            spark.conf.set(OUTPUT_DIR_CONF, f"{tmp_path}/{name}")
            assert run().count() >= len(texts)
            left[name] = sorted(p.parent.parent.name for p in (tmp_path / name).rglob("_SUCCESS"))
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF) if before is None else spark.conf.set(OUTPUT_DIR_CONF, before)
    assert left == {"near": ["near_duplicates"], "repeats": ["spans"], "mix": ["mix", "readings"]}


def test_pipeline_sends_texts_to_python_once_to_name_their_language(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en", "web", 22)], "doc_id long, text string, lang string, source string, n_chars long")
    plan = keep_known_languages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "MapInArrow" not in plan


def test_pipeline_drops_documents_without_a_shuffle_of_their_texts(spark, tmp_path):
    """The list of documents to drop is short enough to be sent to where the texts are."""
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "something else"), (4, None)], "doc_id long, text string")
    spark.createDataFrame([("t1", "something else")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for stage, left in ((keep_one_of_each_group, [1, 3, 4]), (drop_test_text, [1, 2, 4])):
            kept = stage(spark, docs, str(tmp_path))
            assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.doc_id for r in kept.collect()) == left
    finally:
        spark.conf.set(limit, before)


def test_hashing_of_phrases_takes_bounded_memory():
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdefghij ", k=2000)) for _ in range(2500)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in _phrases(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > len(texts)
    assert most < 150e6
