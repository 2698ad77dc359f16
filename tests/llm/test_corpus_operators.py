"""The corpus operators against brute force, round trips and held-out rows.

All texts are made up for these tests, credentials included.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fleetmap.llm import language, leaks, near_copies, quality, queries, repeats, secrets, segmentation, token_counts, url_rules, vectors

ODD_TEXTS = [None, "", " \n\t ", "x", "é" * 3000, "word " * 4000, "\x00\x85a b", "a b c", "日本語のテキスト 😀"]


def words(rng, n, stock=4000):
    return " ".join(f"w{rng.randrange(stock)}" for _ in range(n))


def docs_of(spark, texts, first=1):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts, first)], "doc_id long, text string, id string, spans int")


def by_id(frame):
    return {r["id"]: r for r in frame.collect()}


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())


# ---------------------------------------------------------------- secrets

def strong_spans(text):
    assign = re.compile(secrets.ASSIGN.replace("(?i)", ""), re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_strong_secrets_match_brute_force(spark):
    rng = random.Random(2)
    parts = ["password", "Token", "api_key", "APIKEY", "=", ":", " ", "\"", "'", "AKIA", "abcdef0123456789", "é", "\n", "ſecret", "ABCDEFGHIJKLMNOP", "x9", "."]
    texts = ODD_TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    found = by_id(secrets.find_secrets(docs_of(spark, texts)))
    for i, text in enumerate(texts, 1):
        assert [tuple(s) for s in found[i]["spans"] if s["rank"] < 3] == strong_spans(text or ""), repr(text)


def test_weak_parts_need_their_complement(spark):
    login, short = "user=alice", "password=hunter22"
    far = " text" * 100 + " "
    texts = [f"{login} {short}", login, short, f"{login}{far}{short}", f"see https://db.example.com/x {short}", f"{login}{far}{login} {short}"]
    found = by_id(secrets.find_secrets(docs_of(spark, texts)))
    cut = lambda i: [texts[i - 1][s["start"]:s["end"]] for s in found[i]["spans"]]
    assert cut(1) == [login, short] and cut(5) == ["https://db.example.com/x", short]
    assert cut(2) == cut(3) == cut(4) == [] and cut(6) == [login, short]


def test_redaction_masks_spans_and_keeps_the_rest(spark):
    docs = docs_of(spark, ["é token=abcdefghijklmnop é", None, "clean", "a" * 20 + " " + "b" * 16])
    masked = secrets.redact_secrets(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {
        1: "é [REDACTED] é", 2: None, 3: "clean", 4: "[REDACTED] [REDACTED]"}


# ----------------------------------------------------------------- tokens

def test_chunked_counts_equal_whole_texts(spark, model):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["a" * 900, " " * 700, "漢字" * 400, *["".join(rng.choice("ab 漢é\n😀.") for _ in range(800)) for _ in range(40)]]
    found = by_id(token_counts.count_tokens(docs_of(spark, texts), queries.piece_model(), chunk=150))
    for i, text in enumerate(texts, 1):
        assert found[i]["n_tokens"] == len(model.encode(text or "")) and found[i]["n_bytes"] == len((text or "").encode())


def test_pieces_decode_to_the_text_and_are_the_best(spark):
    texts = ODD_TEXTS + ["worldwide thththing", "two  spaces\n\nlines"]
    found = segmentation.encode_pieces(docs_of(spark, texts), queries.piece_model()).cache()
    rows = by_id(found)
    back = by_id(segmentation.decode_pieces(found, queries.piece_model()))
    for i, text in enumerate(texts, 1):
        assert rows[i]["same_text"] and back[i]["text"] == (text or ""), repr(text)
        scores = [rows[i]["score"], *[o["score"] for o in rows[i]["others"]]]
        assert scores == sorted(scores, reverse=True)


def test_n_best_matches_all_segmentations(model):
    lattice = segmentation.Lattice(model)

    def every(word, at=0):
        if at == len(word):
            yield 0.0
        else:
            for end, _, score in lattice.edges(word, at):
                yield from (score + rest for rest in every(word, end))

    for word in ("▁worldwide", "▁the", "▁ab漢x", "▁▁the"):
        best = sorted(every(word), reverse=True)[:5]
        assert np.allclose([s for s, _ in lattice.n_best(word, 5)], best)
        ids, sizes, scores, behind = lattice.best_of_all([word, "▁x"])
        assert tuple(ids[:sizes[0]].tolist()) == lattice.best(word)[0]
        assert np.isclose(scores[0], best[0]) and np.isclose(behind[0], best[0] - best[1])


# -------------------------------------------------------------- addresses

def test_url_verdicts(spark):
    urls = {"http://a.net/x": "net/", "http://example.net/en/1": "example.net/en/", "https://m.example.net/en": "net/",
            "http://notexample.com/de/": None, "http://EXAMPLE.com/de/?q#f": "example.com/de/", "http://net": None, "http://x.org/fr/a": "org/fr/",
            "no address": None, None: None, "http://a.net:80/": None, "//x.net/": None}
    sites = [url_rules.site_rule(v, s) for v, s in queries.SITE_RULES]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, *urls])], "page_id long, url string, token string")
    judged = url_rules.judge_addresses(pages, [*sites, *url_rules.UNWANTED]).collect()
    assert len(judged) == 2 * len(urls)
    for r in judged:
        assert r["rule"] == urls[r["url"]], r
    spam = url_rules.judge_addresses(spark.createDataFrame([("http://cheap-pills.example.org/",), ("http://pills.example.org/cheap",)], "url string"),
                                     [*sites, *url_rules.UNWANTED])
    assert sorted(r["verdict"] for r in spam.collect()) == ["allow", "block"]


# --------------------------------------------------------------- passages

def without_repeats(texts, window):
    lists = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in lists for i in range(len(w) - window + 1))
    out = []
    for w in lists:
        keep = [True] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                keep[i:i + window] = [False] * window
        out.append(" ".join(x for x, k in zip(w, keep, strict=True) if k))
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    shared = [words(rng, 12) for _ in range(4)]
    texts = ODD_TEXTS + ["a a a a a a a a a a a a", "a  a\na a a a a a a a a a a"]
    texts += [" ".join(rng.choice([words(rng, rng.randrange(9), 30), rng.choice(shared)]) for _ in range(9)) for _ in range(120)]
    texts += [f"{words(rng, 3)} {shared[0]} {words(rng, 3)}" for _ in range(200)]
    found = by_id(repeats.remove_repeated_passages(docs_of(spark, texts).repartition(5), window=10))
    assert [found[i + 1]["kept"] for i in range(len(texts))] == without_repeats(texts, 10)


def test_a_passage_in_a_hundredth_of_all_texts_stays_in_step(spark, monkeypatch):
    """The same words go whether or not the passage's runs are known to be common."""
    rng = random.Random(6)
    passage = words(rng, 40)
    texts = [f"{words(rng, 20)} {passage} {words(rng, 20)}" if i % 100 == 0 else words(rng, 30) for i in range(2000)]
    expected = without_repeats(texts, 10)
    for least in (2, 10 ** 6):
        monkeypatch.setattr(repeats, "COMMON_TEXTS", least)
        monkeypatch.setattr(repeats, "COMMON_SAMPLE", 0.5)
        seeds = repeats.common_seeds(docs_of(spark, texts), 64)
        assert (len(seeds) > 0) == (least == 2)
        found = by_id(repeats.remove_repeated_passages(docs_of(spark, texts), window=10))
        assert [found[i + 1]["kept"] for i in range(len(texts))] == expected


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(repeats, "window_hashes", lambda h, n: np.zeros(max(0, len(h) - n + 1), np.uint64))
    data = b"a b c d e f a b c d "
    own = repeats.split_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    assert repeats.repeated_windows(own, 4).nonzero()[0].tolist() == [0, 6]


# --------------------------------------------------------------- language

def test_languages_of_held_out_documents(spark, small_tables):
    docs = queries.table(spark, small_tables, "documents")
    found = queries.document_languages(spark, small_tables).join(docs, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found) > 0
    model = language.train_language_model(docs)
    odd = by_id(language.identify_language(docs_of(spark, ODD_TEXTS + ["12 34 !"]), model))
    assert [odd[i]["lang_pred"] == "und" for i in (1, 2, 3, 10)] == [True] * 4 and odd[4]["lang_pred"] != "und"
    empty = language.train_language_model(docs.limit(0))
    assert by_id(language.identify_language(docs_of(spark, ["text"]), empty))[1]["lang_pred"] == "und"


def test_texts_in_unknown_languages_go(spark, small_tables):
    model = language.train_language_model(queries.table(spark, small_tables, "documents"))
    texts = ["The ones that he had there", "Сегодня хорошая погода и мы идём гулять в парк", "12 34", None, "", "今日はとても良い天気なので公園へ散歩に行きます", "The ones that he had there"]
    docs = spark.createDataFrame([(None if i == 6 else 1, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, fit double")
    kept = language.drop_foreign(docs, model)
    assert kept.columns == docs.columns and [r["text"] for r in kept.collect()] == [texts[0]] * 2
    untaught = language.train_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert language.drop_foreign(docs, untaught).count() == 4
    assert language.drop_foreign(docs.limit(0), model).count() == 0


# ------------------------------------------------------------ near copies

def test_near_copies_are_grouped_and_others_left_alone(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS + [None, ""]
    groups = {}
    for n in (60, 400, 3000):
        first = words(rng, n).split()
        for k in range(4):
            copy = list(first)
            for _ in range(k * max(1, n // 100)):
                copy[rng.randrange(n)] = "changed"
            texts.append(" ".join(copy))
            groups[len(texts)] = n
    alone = [len(texts) + 1 + i for i in range(60)]
    texts += [words(rng, 80) for _ in alone]
    found = by_id(near_copies.near_copy_groups(docs_of(spark, texts)))
    for n in set(groups.values()):
        assert len({found[i]["group_id"] for i in groups if groups[i] == n}) == 1
    for i in [*range(1, 4), 10, 11, *alone]:
        assert found[i]["kept"] and found[i]["group_id"] == i
    twice = docs_of(spark, ["one two three", "one two three"]).unionByName(docs_of(spark, ["one two three"]))
    assert near_copies.keep_one_per_group(twice).count() == 1


def test_rows_without_a_usable_id_take_part(spark):
    rng = random.Random(8)
    long, other = words(rng, 90), words(rng, 70)
    rows = [(1, long), (None, long), (None, edited(rng, long, 0.1)), (None, other), (None, other), (5, other + " more"), (5, words(rng, 50)), (None, None), (9, ""), (9, "")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, group_id string")
    kept = near_copies.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    texts = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert (1, long) in texts and (None, None) in texts and (9, "") in texts and (5, rows[6][1]) in texts and len(texts) == 5
    assert near_copies.keep_one_per_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length,edits", [(6, 1), (10, 2), (15, 3), (61, 12), (120, 24)])
def test_short_copies_with_many_edits_are_found(spark, length, edits):
    rng = random.Random(length)
    originals = [words(rng, length) for _ in range(200)]
    found = by_id(near_copies.near_copy_groups(docs_of(spark, originals + [edited(rng, t, edits / length) for t in originals])))
    assert sum(found[i + 200]["group_id"] == i for i in range(1, 201)) >= 0.9 * 200


def test_unrelated_texts_with_a_common_passage_stay_apart(spark):
    rng = random.Random(9)
    passage = words(rng, 40)
    found = near_copies.near_copy_groups(docs_of(spark, [f"{passage} {words(rng, rng.randrange(60, 200))}" for _ in range(3000)]))
    assert found.where("kept").count() == 3000


def test_texts_with_several_common_runs_are_compared_once():
    run, block, group = np.array([5, 5, 7, 7]), np.array([0, 0, 1, 1]), np.array([1, 2, 1, 2])
    marks = np.array([[5, 7, -1]] * 4)
    pairs = near_copies.close_pairs(block, np.zeros(4, int), np.ones(4, bool), group, np.full(4, 100), np.zeros((4, 256), np.uint8), run, marks, 0.8)
    assert [(a.tolist(), b.tolist()) for a, b, _ in pairs if len(a)] == [([0], [1])]


def test_texts_with_many_common_runs_are_sent_once(spark):
    rng = random.Random(11)
    passage = [(i, run, i) for i in range(100) for run in range(40) if rng.random() < 0.8]
    others = [(i, 1000 + rng.randrange(60), i) for i in range(80, 160) for _ in range(5)]
    rows = spark.createDataFrame(sorted({*passage, *others}), "id long, sketch long, group long")
    families = {r["id"]: set(r["families"]) for r in near_copies._families(rows).collect()}
    assert {len(families[i]) for i in range(80)} == {1}
    runs = defaultdict(set)
    for i, run, _ in rows.collect():
        runs[run].add(i)
    assert all(families[a] & families[b] for ids in runs.values() for a in ids for b in ids if len(ids) > 1)


def test_copies_that_consist_of_common_passages_are_found(spark):
    rng = random.Random(10)
    passages = [words(rng, 160) for _ in range(4)]
    copies = [edited(rng, p, 0.1) for p in passages for _ in range(2)]
    others = [f"{p} {words(rng, 60)}" for p in passages for _ in range(1000)]
    found = by_id(near_copies.near_copy_groups(docs_of(spark, copies + others)))
    assert [found[i]["group_id"] for i in range(1, 9)] == [1, 1, 3, 3, 5, 5, 7, 7]
    assert all(found[i]["kept"] for i in range(9, 4009))


def edited(rng, text, share):
    """The text with this share of its words replaced."""
    out = text.split()
    for i in rng.sample(range(len(out)), round(share * len(out))):
        out[i] = f"changed{rng.randrange(10**9)}"
    return " ".join(out)


def test_copies_of_one_original_that_are_no_copies_of_each_other(spark):
    rng = random.Random(3)
    original = words(rng, 400)
    texts = [edited(rng, original, 0.12) for _ in range(120)]
    texts[60] = original
    found = near_copies.near_copy_groups(docs_of(spark, texts)).collect()
    assert {r["group_id"] for r in found} == {1}


@pytest.mark.parametrize("share", [0.15, 0.2])
def test_copies_with_many_edits_are_found(spark, share):
    rng = random.Random(5)
    originals = [words(rng, 400) for _ in range(150)]
    found = by_id(near_copies.near_copy_groups(docs_of(spark, originals + [edited(rng, t, share) for t in originals])))
    assert sum(found[i + 150]["group_id"] == i for i in range(1, 151)) >= 0.97 * 150


def test_edit_similarity_is_levenshtein():
    rng = random.Random(1)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    for _ in range(400):
        a = [rng.choice("abc") for _ in range(rng.randrange(12))]
        b = [x if rng.random() < 0.8 else rng.choice("abc") for x in a if rng.random() < 0.9] + ["c"] * rng.randrange(3)
        true = 1 - edits(a, b) / max(len(a), len(b), 1)
        assert near_copies.edit_similarity(a, b, 0.5) == pytest.approx(true if true >= 0.5 - 1e-9 else 0.0)


# ---------------------------------------------------------------- quality

def test_quality_of_held_out_documents(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    found = queries.document_quality(spark, data).join(queries.table(spark, data, "labels"), "doc_id").where("held_out and quality is not null").collect()
    assert sum(r["predicted"] == r["quality"] for r in found) >= 0.95 * len(found) > 0
    assert all(0 <= r["score"] <= 1 for r in found)
    odd = quality.score_quality(docs_of(spark, ODD_TEXTS), queries.table(spark, data, "labels").limit(0))
    assert [r["score"] for r in odd.collect()] == [0.5] * len(ODD_TEXTS)


def test_isotonic_is_the_nearest_rising_sequence():
    assert quality.isotonic(np.array([0.0, 1, 0, 1, 1]), np.ones(5)).tolist() == [0, 0.5, 0.5, 1, 1]


# ------------------------------------------------------------------ leaks

def test_leaked_passages_are_found_with_replaced_words(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in (6, 12, 20, 45)] + [None, "", "too short"]
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items)], "item_id long, text string, place int")
    texts, want = list(ODD_TEXTS), set()
    for i, item in enumerate(items[:4]):
        for changed in (0, 2) if i > 1 else (0,):
            own = item.split()
            for k in range(changed):
                own[len(own) // 3 * (k + 1)] = "changed"
            texts.append(f"{words(rng, 30)} {' '.join(own)} {words(rng, 30)}")
            want.add((len(texts), i))
    texts += [words(rng, 100) for _ in range(50)] + [" ".join(items[3].split()[:10])]
    found = leaks.find_leaks(docs_of(spark, texts), benchmark).collect()
    assert {(r["id"], r["item"]) for r in found} == want
    assert all(r["first_word"] == 30 for r in found)
    assert leaks.drop_leaks(docs_of(spark, texts), benchmark).count() == len(texts) - len(want)
    assert leaks.find_leaks(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_passages_with_a_fifth_of_their_words_replaced_are_found(spark):
    rng = random.Random(11)
    items = [words(rng, n) for n in (5, 6, 7, 11, 15, 20, 40, 59) for _ in range(25)]
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    texts = []
    for item in items:
        own = item.split()
        for i in rng.sample(range(len(own)), len(own) // 5):
            own[i] = "changed"
        texts.append(f"{words(rng, 30)} {' '.join(own)} {words(rng, 30)}")
    found = leaks.find_leaks(docs_of(spark, texts), benchmark).collect()
    assert {(r["id"], r["item"]) for r in found} == {(i, i) for i in range(1, len(items) + 1)}


# ---------------------------------------------------------------- vectors

def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 20))
    near = base[:150].repeat(4, 0) + rng.normal(size=(600, 20)) * 0.35
    rows = [*base.tolist(), *near.tolist(), *[base[0].tolist()] * 300]
    odd = [None, [], [0.0] * 20, [float("nan")] + [1.0] * 19, [None] + [1.0] * 19, [1.0] * 7]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, n string")
    found = by_id(vectors.near_vector_groups(frame))
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    got = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (got <= linked.sum(1)).all() and got.sum() >= 0.99 * linked.sum() > 0
    for i in range(len(rows), len(rows) + len(odd)):
        assert tuple(found[i]) == (i, 0, i, True)


@pytest.mark.parametrize("spread", [6, 10])
def test_links_of_vectors_that_spread_in_few_directions(spark, spread):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(6000, spread)) @ rng.normal(size=(spread, 64)) + rng.normal(size=(6000, 64)) * 0.05
    found = by_id(vectors.near_vector_groups(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")))
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.9).sum() - len(x)
    assert linked >= sum(r["n_links"] for r in found.values()) >= 0.97 * linked > 0


# ------------------------------------------------------------- everything

def test_empty_tables_give_empty_results(spark):
    docs = docs_of(spark, ["x"]).limit(0)
    path = queries.piece_model()
    for frame in (secrets.find_secrets(docs), token_counts.count_tokens(docs, path), repeats.remove_repeated_passages(docs),
                  segmentation.encode_pieces(docs, path), near_copies.near_copy_groups(docs), leaks.find_leaks(docs, docs, item_id_col="doc_id"),
                  vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                  url_rules.judge_addresses(spark.createDataFrame([], "url string"), url_rules.UNWANTED)):
        assert frame.count() == 0


def test_digests_describe_the_strong_spans(spark, small_tables):
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, small_tables, "documents").collect()}
    for r in queries.secret_spans(spark, small_tables).collect():
        spans = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in strong_spans(texts[r["doc_id"]]))
        assert r["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
