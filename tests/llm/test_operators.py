"""The operators over small tables with odd rows, against brute force where SQL has no say."""

import hashlib
import itertools
import math
import os
import random
from zlib import crc32

import pytest
from xxhash import xxh64_intdigest

from sheaf.llm import decontaminate, language, licences, mixture, quality, rules, scoring, simhash, tokens, warc

# Columns after source have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, score double, size int, row int, fp string, _row_key int, carried int, quality int, _doc_id int, _text_hash int"
PLAIN = "the quick grey heron waits by the river while small boats drift slowly past old stone walls"
ROWS = [
    (5, PLAIN, "en", "b"), (3, PLAIN.upper(), "en", "a"), (3, PLAIN.upper(), "en", "a"), (9, PLAIN + " again", "en", None),
    (1, None, None, "a"), (2, "", "en", "b"), (None, "ein kurzer satz", "de", "a"), (7, "  \n\t ", "de", None), (8, "?!", None, "c"),
    (4, "Über den alten Brücken liegt der Nebel und die Boote warten auf den Morgen am Fluss", "de", "c"),
    (6, "word " * 6000, "en", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 0.5, 1, 2, "x", 3, 4, 5, 6, 7) for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(5, 1), (3, 0), (3, None), (None, 1), (6, 0), (99, 1)], "doc_id bigint, quality int")


def test_near_duplicate_groups_equal_brute_force(spark, docs):
    fps = [simhash.fingerprint((r[1] or "").encode(), 3) for r in ROWS]
    group = list(range(len(ROWS)))
    for i, j in itertools.combinations(range(len(ROWS)), 2):
        if (fps[i] ^ fps[j]).bit_count() <= 2 and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    want = sorted(
        (str(r[0]), f"{fps[i]:016x}", min(s[0] for s, g in zip(ROWS, group, strict=True) if g == group[i] and s[0] is not None) if any(
            s[0] is not None and g == group[i] for s, g in zip(ROWS, group, strict=True)) else None)
        for i, r in enumerate(ROWS)
    )
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in got) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("_row_key = 3").count() == len(set(group))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_fingerprint_links_equal_all_pairs(spark):
    base = [xxh64_intdigest(bytes([i])) for i in range(40)]
    values = {b ^ m for b in base for m in (0, 1, 3, 1 << 63, (1 << 40) | 2, 7 << 20)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = {(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    got = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp bigint"), 2).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_quality_scores_every_row(docs, labels):
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == len(ROWS) and all(0 <= r["score"] <= 1 for r in got)
    assert quality.score_quality(docs, labels.limit(0)).where("score <> 0.5").count() == 0
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_archives_hold_every_page(spark):
    rows = [(1, "http://a.example", "<p>x</p>"), (4, None, "<p>x</p>"), (2, "u", None), (3, "u", ""), (None, "u", "é"), (6, "u", "é"), (7, "u", "z")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id bigint, url string, html string, original int")
    got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages), keep_payload=True).collect()}
    largest = {}
    for page_id, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", 0), page_id or 0)
    for page_id, _, html in rows:
        r, first = got[page_id], largest[html or ""]
        assert (r["payload_bytes"], r["payload_digest"]) == (len((html or "").encode()), warc.payload_digest((html or "").encode()))
        assert (r["record_type"], r["refers_to"]) == (("response", None) if page_id == first else ("revisit", first))
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_rules_keep_what_no_cutoff_rejects(docs, labels):
    got = {(r["doc_id"], r["n_words"], r["base_failed"], r["kept"]) for r in rules.apply_rules(docs, labels).collect()}
    assert (6, 6000, True, False) in got and (1, 0, True, False) in got and (5, 17, True, False) in got


def test_scores_by_count_equal_brute_force(docs):
    held = lambda r: r[0] is None or crc32(str(r[0]).encode()) % 10 == 0
    words = lambda r: [*(r[1] or "").encode().lower().split(), b"\n"]
    train = [w for r in ROWS if not held(r) for w in words(r)]
    counts = {w: train.count(w) for w in set(train)}
    base = lambda r: sum(math.log10((counts.get(w, 0) + 0.1) / (len(train) + 0.1 * (len(counts) + 1))) for w in words(r))
    got = sorted(scoring.score_documents(docs).collect(), key=lambda r: (str(r["doc_id"]), r["n_tokens"]))
    want = sorted(ROWS, key=lambda r: (str(r[0]), len(words(r))))
    for r, w in zip(got, want, strict=True):
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held(w), len(words(w)), len(train))
        assert r["n_known"] == sum(x in counts for x in words(w)) and r["base_score"] == pytest.approx(base(w)) and r["score"] < 0
    assert scoring.score_documents(docs.limit(0)).count() == 0


def test_token_files_hold_all_ids_in_order(docs):
    got = tokens.read_token_files(tokens.write_token_files(docs), keep_ids=True).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [1, 2, 3, 3, 4, 5, 6, 7, 8, 9, None]
    start = 0
    for r in got:
        assert r["start"] == start and r["n_tokens"] == len(r["ids"]) and r["ids"][-1] == 2
        start += r["n_tokens"]
    assert tokens.read_token_files(tokens.write_token_files(docs.limit(0))).count() == 0


def test_benchmark_passages_equal_brute_force(spark, docs):
    words = PLAIN.split()
    items = [(1, " ".join(words[2:14])), (2, "Kurzer Satz"), (3, " ".join(words[:9]) + " x"), (4, ""), (5, None), (10, " ".join(["word"] * 12)),
             (None, "nebel und die")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda text: licences.split_words((text or "").encode())
    want = []
    for r in ROWS:
        own, hit, found = split(r[1]), set(), set()
        for item_id, text in items:
            item = split(text)
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for at in range(len(own) - size + 1):
                if size and tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(str(item_id)) if item_id is not None else None
        want.append((str(r[0]), len(own), len(hit), sorted(found)))
    got = decontaminate.contamination(docs, benchmark)
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got.collect()) == sorted(want)
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not w[2] for w in want)
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_words_of_odd_texts_are_counted(spark):
    texts = [None, "", " ", "...", "one", " One,two ", "a\x00b\tc\n", "Straße 12–13 😀x", "x-", "-x"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "ONE")], "item_id bigint, text string")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            found = decontaminate.contamination(docs, benchmark)
            got = {r["doc_id"]: (r["n_words"], r["n_hit"]) for r in found.collect()}
            assert [got[i] for i in range(len(texts))] == [(0, 0), (0, 0), (0, 0), (0, 0), (1, 1), (2, 1), (3, 0), (3, 0), (1, 0), (1, 0)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    # Texts are split between words; matching each word costs several times as much.
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_mixture_targets_equal_repeated_sharing(spark, docs):
    got = mixture.mix_sources(docs).collect()
    sizes = {}
    for r in ROWS:
        sizes[r[3]] = sizes.get(r[3], 0) + len((r[1] or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in targets]
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            targets |= share
            break
        for s in over:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
    assert len(got) == len(ROWS) and all(r["target"] == pytest.approx(targets[r["source"]]) and 0 <= r["repeats"] <= 2 for r in got)
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["repeats"] for r in got)
    assert mixture.mix_sources(docs.limit(0)).count() == 0


def test_licences_and_languages_take_odd_rows(docs):
    assert licences.scan_licences(docs).where("score > 0").count() == 0
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs).collect()}
    assert found[1] == found[2] == found[8] == "und" and found[5] == "en"
    assert {r["lang_pred"] for r in language.identify_languages(docs.where("lang is null")).collect()} == {"und"}


def test_language_code_lengths_equal_a_plain_walk(spark):
    texts = {"a": [b"banana band", b"bandana"], "b": [b"abba", b"cab b"]}
    # The row with id 1 isn't held out.
    rows = [(1, text.decode(), lang) for lang, own in texts.items() for text in own]
    trees = language.learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    followers = [{} for _ in texts]
    for found, lang in zip(followers, texts, strict=True):
        for text in texts[lang]:
            whole = b"   " + text
            for at in range(3, len(whole)):
                for order in range(4):
                    seen = found.setdefault(whole[at - order : at], {})
                    seen[whole[at]] = seen.get(whole[at], 0) + 1

    def bits(found, text):
        whole, total = b"   " + text, 0.0
        for at in range(3, len(whole)):
            for order in (3, 2, 1, 0, -1):
                if order < 0:
                    total += 8
                elif seen := found.get(whole[at - order : at]):
                    n, kinds = sum(seen.values()), len(seen)
                    if whole[at] in seen:
                        total += math.log2((n + kinds) / seen[whole[at]])
                        break
                    total += math.log2((n + kinds) / kinds)
        return total

    for text in (b"band", b"", b"zebra cab", b"abba banana"):
        assert language.code_lengths(trees, [text])[0] == pytest.approx([bits(f, text) for f in followers], rel=1e-5)


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = language.identify_languages(docs).where("held_out").join(docs.where("lang is not null"), "doc_id")
    assert held.where("lang = lang_pred").count() > 0.95 * held.count()


def test_digest_is_sha1():
    assert warc.base64.b32decode(warc.payload_digest(b"abc")) == hashlib.sha1(b"abc").digest()


def test_model_scores_words_beyond_the_most_frequent(spark):
    # Made-up texts of 3,000 pairs of words that always come together, all equally often.
    pairs = [f"a{i} b{i}" for i in range(3000)]
    texts = [(d, " ".join(pairs[(d * 7919 + j * 31) % 3000] for j in range(600))) for d in range(300)]
    scores = scoring.score_documents(spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(2)).where("held_out")
    gain = scores.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
    assert gain > 2


def test_small_language_keeps_its_runs_beside_a_large_one(spark):
    # Made-up texts: one language has a thousand times the text of the other.
    rows = [(i, "abcd" * 5000, "large") for i in range(20)] + [(i, "wxyz" * 5, "small") for i in range(20, 40)]
    trees = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), nodes=200)
    assert int.from_bytes(b"wxyz") in trees.levels[language.ORDER].followers.numbers.tolist()


def test_hundred_languages_keep_small_tables_and_their_labels(spark):
    # Made-up languages: each has its own thirty words of the same letters.
    draw = random.Random(8)
    words = {f"l{i:02}": ["".join(draw.choices("abcdefghij", k=6)) for _ in range(30)] for i in range(100)}
    rows = [(d, " ".join(draw.choices(words[lang], k=60)), lang) for d, lang in enumerate(sorted(words) * 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language.identify_languages(docs).join(docs, "doc_id").where("held_out and lang <> lang_pred").count() == 0
    for level in language.learn_languages(docs, nodes=5_000).levels:
        assert len(level.followers.bits) <= 5_000
    # Followers too rare to be kept are priced by shorter contexts, which still tell languages apart.
    small = language.learn_languages(docs, nodes=10_000)
    bits = language.code_lengths(small, [text.encode() for _, text, _ in rows])
    assert sum(small.languages[b] == r[2] for b, r in zip(bits.argmin(1), rows, strict=True)) > 0.95 * len(rows)


def test_licence_phrases_equal_brute_force(spark):
    draw = random.Random(5)
    pieces = ["Under", "the", "MIT", "license", "apache", "License,", "version", "2", "2.0", "cc", "BY", "nc", "é", "under the mit license", "cc-by-nc", "apache license version 2", "\n"]
    texts = [None, "", *(" ".join(draw.choices(pieces, k=draw.randrange(1, 40))) for _ in range(400))]
    got = licence_rows(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    for doc_id, text in enumerate(texts):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        places = sorted((i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert got[doc_id] == (len(words), places)


def licence_rows(docs):
    return {r["doc_id"]: (r["n_words"], sorted((p["start"], p["label"]) for p in r["phrases"])) for r in licences.scan_licences(docs).collect()}


def test_no_documents_give_no_rows(docs, labels):
    none = docs.limit(0)
    assert licences.scan_licences(none).count() == language.identify_languages(none).count() == 0
    assert quality.score_quality(none, labels).count() == rules.apply_rules(none, labels).count() == 0
