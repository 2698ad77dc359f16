"""Spelling variants, capture archives and filter orders against brute force.

All texts and pages are made up for these tests.
"""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest

from fleetmap.llm import captures, filter_audit, queries, spelling

SHAPE = "doc_id long, text string, source string, part string, mask int, word string"


def docs_of(spark, rows):
    """Rows of (doc_id, text, source), with further columns whose names clash with the operators' own."""
    return spark.createDataFrame([(*r, "clash", 7, "clash") for r in rows], SHAPE)


# ------------------------------------------------------- spelling variants

def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(counts, ratio=spelling.RATIO):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def found_variants(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {tuple(r) for r in spelling.spelling_variants(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()}


@pytest.mark.parametrize("letters", ["ab", "abcdé", "abcdefghijklmnop"])
def test_variants_equal_brute_force(spark, letters):
    rng = random.Random(letters)
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(6, 10))) for _ in range(150)}
    for w in list(words):
        at = rng.randrange(len(w))
        words |= {w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1:]}
    counts = {w: rng.choice([5, 6, 25, 130, 700, 4000]) for w in words if len(w) >= 6}
    assert found_variants(spark, counts) == variants(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdef" + "g" * i: 5 ** (i + 1) for i in range(9)}
    assert found_variants(spark, counts) == variants(counts)
    assert {r[2] for r in found_variants(spark, counts)} == {"abcdefgggggggg"}


def test_word_counts(spark):
    texts = [None, "", "Straße STRASSE", "Éclairs éclairs Öffnung", "short " * 9, "x" * 50_000, "garden-garden garden2garden_GARDEN", "don't couldn't"]
    docs = docs_of(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(2, "garden", "s")] * 2)
    want = Counter(w.translate({i: i + 32 for i in range(65, 91)}) for t in [*texts, "garden", "garden"]
                   for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs, least_count=1).collect()} == want
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == {w: n for w, n in want.items() if n >= 5} == {"garden": 7}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


# -------------------------------------------------------- capture archives

def test_archives_round_trip_in_global_order(spark, tmp_path):
    rng = random.Random(1)
    bodies = [None, "", "same body", "same body", "é😀" * 40_000, "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n", *[f"page {i}" for i in range(5)]]
    urls = [None, "no address", "https://b.example.com/x?y#z", "http://B.example.com:80/x?y", "http://a.example.org", "https://example.com/a\r\nb"]
    rows = [(i, rng.choice(urls), rng.choice(bodies), "clash", "clash") for i in range(400)] + [(None, urls[2], "same body", "", ""), (7, urls[2], "twice", "", ""), (7, urls[2], "twice", "", "")]
    rng.shuffle(rows)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, id string, archive string").repartition(7)
    index = captures.archive_captures(pages, str(tmp_path)).collect()
    largest = {}
    for i, _, body, *_ in rows:
        if i is not None:
            largest[body or ""] = max(i, largest.get(body or "", -1))
    want = Counter()
    for i, url, body, *_ in rows:
        data, first = (body or "").encode(), largest[body or ""]
        revisit = i is not None and i < first
        want[i, url and url.replace("\r\n", "%0D%0A"), len(data), captures.payload_digest(data), "revisit" if revisit else "response", first if revisit else None] += 1
    assert Counter((r["id"], r["url"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in index) == want
    keys = [(r["url_key"], r["captured_at"], -1 if r["id"] is None else r["id"]) for r in index]
    assert keys == sorted(keys)
    for r in index[::40]:
        with open(tmp_path / "data" / r["archive"], "rb") as archive:
            archive.seek(r["offset"])
            record = next(captures.gzip_members(archive))[2]
        assert captures.index_entry(record)["id"] == r["id"]


def test_small_payloads_times_and_empty_tables(spark, tmp_path):
    pages = spark.sql("select * from values (1, 'http://a.b/', 'xy', timestamp'2024-05-02 03:04:05'), (2, 'http://a.b/', 'xy', timestamp'2024-05-01 00:00:00'), "
                      "(3, 'http://a.b/', 'longer', null), (4, 'http://a.b/', 'longer', null) as t(page_id, url, html, at)")
    index = captures.archive_captures(pages, str(tmp_path / "a"), time_col="at", least_bytes=3).collect()
    assert [(r["id"], r["captured_at"], r["refers_to"]) for r in index] == [
        (3, captures.UNDATED, 4), (4, captures.UNDATED, None), (2, "2024-05-01T00:00:00Z", None), (1, "2024-05-02T03:04:05Z", None)]
    assert captures.archive_captures(pages.limit(0), str(tmp_path / "b")).count() == 0


def test_damaged_payloads_are_noticed():
    record = captures.warc_record({"id": 1, "url": "http://a.b/", "payload": b"right", "captured_at": captures.UNDATED, "refers_to": None})
    with pytest.raises(ValueError, match="damaged"):
        captures.index_entry(record.replace(b"\r\n\r\nright", b"\r\n\r\nwrong"))


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_like_sorting(runs):
    rng = random.Random(runs)
    lists = [sorted((rng.randrange(9), rng.randrange(9)) for _ in range(rng.choice([0, 1, 30]))) for _ in range(runs)]
    assert list(captures.LoserTree(lists)) == sorted(x for part in lists for x in part)


def test_hot_address_is_cut_by_id(spark, monkeypatch):
    monkeypatch.setattr(captures, "BLOCK_ENTRIES", 10)
    entry = {n: None for n in captures._ENTRY.names} | {"url_key": "com,example)/", "captured_at": captures.UNDATED, "archive": "a", "length": 1}
    rows = pa.Table.from_pylist([entry | {"id": i, "offset": i} for i in range(2000)], captures._ENTRY)
    merged = captures.merge_runs(spark.createDataFrame(rows.to_pandas().astype(object).where(lambda d: d.notna(), None), captures._ENTRY_SQL).repartition(5))
    parts = merged.rdd.glom().map(lambda part: [r["id"] for r in part]).collect()
    assert [i for part in parts for i in part] == list(range(2000)) and max(map(len, parts)) < 1000


# ------------------------------------------------------------ filter orders

def orders_by_hand(docs, labels):
    """Every order applied filter by filter to the documents themselves."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails, parts = {}, defaultdict(list)
    for at, (i, text, source) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[at] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                     "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i}
        parts[source or ""].append(at)
    mark = lambda at, name: labels.get(docs[at][0], {}).get(name) == 1
    out = {}
    for part, own in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if fails[d][name]], [d for d in left if not fails[d][name]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[d][name] for d in own) - len(gone), sum(fails[d][name] and sum(fails[d].values()) == 1 for d in own),
                    sum(mark(d, "quality") for d in gone), sum(mark(d, "toxic") for d in gone)]
        for (of, order, step), row in out.items():
            if of == part:
                row.append(total[order[step - 1]])
    return out


def test_filter_orders_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "\x0b \x1c", "A" * 9, "#1", "É" * 30, "word " * 70, " ".join(f"w{i}" for i in range(80)), " ".join(f"W{i}" for i in range(50)) + " |",
             " ".join(f"w{i % 40}" for i in range(60)), "long " * 50_000]
    docs = [(i, rng.choice(texts), rng.choice([None, "", "a", "b"])) for i in range(300)] + [(3, "again", "a")] * 2 + [(9, "again", "b")]
    labels = {i: {"quality": rng.choice([0, 1, None]), "toxic": rng.choice([0, 1])} for i in range(0, 300, 2)}
    frame = spark.createDataFrame([(i, x["quality"], x["toxic"]) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filter_orders(filter_audit.failure_cells(docs_of(spark, docs), frame)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == orders_by_hand(docs, labels)
    assert filter_audit.audit_filter_orders(filter_audit.failure_cells(docs_of(spark, docs).limit(0), frame)).count() == 0


def test_named_reports_cover_their_tables(spark, small_tables):
    pages = queries.archived_pages(spark, small_tables)
    assert pages.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert pages.count() == queries.table(spark, small_tables, "pages").count()
    orders = queries.filter_orders(spark, small_tables)
    kept = orders.where("step = 5").select("part", "kept").distinct()
    assert kept.count() == orders.select("part").distinct().count() == orders.count() / 600
