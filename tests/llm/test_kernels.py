"""The numpy parts against plain versions and exact round trips."""

import gzip
import io
import os
import random
from math import comb

import numpy as np
import pytest
from tokenizers import Tokenizer

from sheaf.llm import boosting, lblm, licences, rules, simple8b, tokens, warc


def test_packed_numbers_come_back():
    draw = np.random.default_rng(1)
    for n in (0, 1, simple8b.BLOCK - 1, simple8b.BLOCK, 3 * simple8b.BLOCK + 7):
        for high in (2, 3, 60, 50_000, 2**59, 2**64 - 1):
            values = draw.integers(0, high, n, dtype=np.uint64)
            values[draw.random(n) < 0.3] = 0
            packed = simple8b.pack(values)
            assert (simple8b.unpack(packed) == values).all()
            if n > 2 * simple8b.BLOCK:
                assert (simple8b.unpack(packed, 1, 2) == values[simple8b.BLOCK : 2 * simple8b.BLOCK]).all()


def test_word_encoder_equals_the_tokenizer():
    with open(tokens.default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    plain, encoder = Tokenizer.from_str(definition), tokens.word_encoder(definition)
    draw = random.Random(3)
    parts = [*"ab cE's!?.,\n\t 12éñ \x1c\r|<>_日本", "'re", " the", "\n\n", " word", "é", "<|endoftext|>", " "]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_added_tokens_in_a_text_are_single_ids():
    with open(tokens.default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    plain, encoder = Tokenizer.from_str(definition), tokens.WordEncoder(definition)
    for number, token in plain.get_added_tokens_decoder().items():
        for text in (f"one {token.content} two", f"one{token.content}two", token.content):
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            assert number in ids and ids == plain.encode(text, add_special_tokens=False).ids


def test_segments_come_back():
    ids = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 2000)]
    stream = io.BytesIO(tokens.format_segment([5, None, 7], ids) * 2)
    for doc_ids, known, counts, values in tokens.read_segments(stream):
        assert (doc_ids[known].tolist(), known.tolist(), counts.tolist()) == ([5, 7], [True, False, True], [3, 0, 2000])
        assert values.tobytes() == b"".join(ids)


def test_warc_records_come_back_and_damage_is_found():
    payloads = [b"", b"<p>\r\n\r\nx</p>", os.urandom(3 * warc.CHUNK)]
    archive = b"".join(warc.format_record(i, "http://a.example/\r\nb", p, None, "2020-01-01T00:00:00Z") for i, p in enumerate(payloads))
    archive += warc.format_record(None, None, payloads[1], 1, "2020-01-01T00:00:00Z")
    records = list(warc.read_records(io.BytesIO(archive), keep_payload=True))
    assert [r.payload for r in records] == [*payloads, None]
    assert records[3].payload_bytes == len(payloads[1]) and records[3].header["WARC-Refers-To"] == "<urn:page:1>"
    wrong = warc.format_record(1, None, b"abc", None, "2020-01-01T00:00:00Z")
    wrong = warc.gzip.compress(warc.gzip.decompress(wrong).replace(b"\r\n\r\nabc", b"\r\n\r\nabd"))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(wrong)))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(archive[:-5])))


def test_trees_learn_a_rule_and_walk_like_a_loop():
    draw = np.random.default_rng(2)
    rows = draw.random((3000, 5))
    labels = ((rows[:, 1] > 0.4) ^ (rows[:, 3] > 0.7)).astype(float)
    trees = boosting.fit(rows[:2000], labels[:2000], trees=40, depth=3)
    chance = boosting.predict(trees, rows[2000:])
    assert ((chance > 0.5) == labels[2000:]).mean() > 0.97
    total = trees.base
    for column, threshold, leaf in zip(trees.column, trees.threshold, trees.leaf, strict=True):
        node = 0
        while node < len(column):
            node = 2 * node + 1 + int(rows[2000, column[node]] > threshold[node])
        total += leaf[node - len(column)]
    assert chance[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_model_probabilities_sum_to_one():
    groups, rows = lblm.dealt(50)
    assert sorted(rows) == list(range(len(rows))) and groups == 5
    model = lblm.start(np.arange(len(rows), dtype=float), groups)
    for before in ([], [2], [3, 1]):
        chances = [np.exp(lblm.log_probabilities(model, np.array([*before, w]))[-1]) for w in range(len(rows))]
        assert sum(chances) == pytest.approx(1, rel=1e-5)


def test_kept_group_sums_give_the_same_probabilities():
    random, (groups, ranks) = np.random.default_rng(1), lblm.dealt(200)
    n = len(ranks)
    # Groups get scores so far apart that some sums of their exponentials are tiny.
    shapes = ((n + 1, 16, 1), (2, 16, 1), (n, 17, 1), (groups, 17, 8))
    model = lblm.Parameters(*(random.normal(0, wide, (rows, columns)).astype(np.float32) for rows, columns, wide in shapes))
    scorer, texts = lblm.Scorer(model), [random.integers(0, n, size) for size in (1, 40, 3000)]
    want = []
    for text in texts:
        for last, before, word in zip(*lblm.contexts(text, n), text, strict=True):
            sought = np.append(model.context[last] * model.position[0] + model.context[before] * model.position[1], 1).astype(float)
            g = word // (n // groups)
            for table, own in ((model.groups, g), (model.rows[g * (n // groups) :][: n // groups], word % (n // groups))):
                scores = table @ sought
                want.append(scores[own] - scores.max() - np.log(np.exp(scores - scores.max()).sum()))
    assert scorer.log_probabilities(*texts) == pytest.approx(np.reshape(want, (-1, 2)).sum(1), rel=1e-4, abs=1e-3)


def test_model_learns_what_follows():
    # Every word of 60 is followed by the next one; the last is rare.
    words = np.concatenate([np.tile(np.arange(59), 8000), np.tile(np.arange(60), 200)])
    groups, _ = lblm.dealt(60)
    trainer = lblm.Trainer(lblm.start(np.bincount(words).astype(float), groups))
    last, before = lblm.contexts(words, 60)
    trainer.learn(last, before, words)
    assert lblm.log_probabilities(trainer.parameters, words[:600]).mean() > np.log(1 / 60) + 1.5
    rare_after = lambda w: lblm.log_probabilities(trainer.parameters, np.array([w - 1, w, 59]))[-1]
    assert rare_after(58) > rare_after(20) + 1


def test_matching_statistics_equal_a_search():
    sequences = [b"a b c a b d".split(), b"b c a e".split(), b"c a".split(), b"a b".split(), b"b".split()]
    automaton = licences.Automaton(sequences)
    draw = random.Random(4)
    inside = lambda run: any(run == s[i : i + len(run)] for s in sequences for i in range(len(s)))
    for _ in range(300):
        words = [draw.choice([b"a", b"b", b"c", b"d", b"e", b"x"]) for _ in range(12)]
        longest = [max((n for n in range(1, i + 1) if inside(words[i - n : i])), default=0) for i in range(1, 13)]
        ends = [(i, n) for i, n in enumerate(longest, 1) if n and (i == 12 or longest[i] != n + 1)]
        found, whole = automaton.read(words)
        places = [(i + len(s), len(s), n) for n, s in enumerate(sequences) for i in range(13 - len(s)) if words[i : i + len(s)] == s]
        assert sorted(whole) == sorted(places)
        assert [f[:2] for f in found] == ends
        for end, length, state in found:
            for number, place in automaton.places[state].items():
                assert sequences[number][place - length : place] == words[end - length : end]


def test_licence_template_with_a_change_is_one_span():
    text = "x y " + dict(reversed(licences.NOTICES))["mit"].replace("free of charge", "free of any charge") + " z. Released under the MIT License."
    phrases, spans = licences.Scanner().scan(licences.split_words(text.encode()))
    assert [(s.label, s.start) for s in spans] == [("mit", 2), ("mit", 55)] and spans[0].covered > 0.9
    assert [p.label for p in phrases] == ["mit"]


def test_similar_licences_are_told_apart():
    for label in ("cc-by", "cc-by-sa", "cc-by-nc", "cc-by-nc-sa", "cc-by-nd", "cc-by-nc-nd", "gpl-2", "gpl-3"):
        for known in (licences.NOTICES, licences.STATEMENTS):
            for text in (text for own, text in known if own == label):
                _, spans = licences.Scanner().scan(licences.split_words(f"x Licensed under: {text}. y".encode()))
                assert [s.label for s in spans] == [label]
    # a change near the end leaves most of both versions in common
    text = dict(licences.NOTICES)["gpl-3"].replace("software foundation", "software foundations")
    _, spans = licences.Scanner().scan(licences.split_words(text.encode()))
    assert [s.label for s in spans] == ["gpl-3"]


@pytest.mark.parametrize("label, text", [
    ("agpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("gpl-3", "licensed under the GNU General Public License v3"),
    ("gpl-2", "Licensed under the GNU General Public License version 2."),
    ("cc-by-sa", "Text: CC BY-SA 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 3.0 Unported License"),
    ("cc0", "released under CC0 1.0"),
    ("mit", "# SPDX-License-Identifier: MIT"),
    ("apache-2", "// SPDX-License-Identifier: Apache-2.0"),
    ("lgpl-2.1", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("apache-2", "Apache License 2.0"),
    ("bsd-3-clause", "BSD 3-Clause License"),
    ("mpl-2", "Mozilla Public License 2.0"),
    ("cc-by-sa", "see https://creativecommons.org/licenses/by-sa/4.0/"),
])
def test_licences_by_kind_and_version(label, text):
    _, spans = licences.Scanner().scan(licences.split_words(text.encode()))
    assert [s.label for s in spans] == [label]


def test_binomial_chance_and_cutoffs():
    assert rules.at_most(1, 3, 0.5) == pytest.approx(0.5)
    assert rules.at_most(2, 40, 0.1) == pytest.approx(sum(comb(40, i) * 0.1**i * 0.9 ** (40 - i) for i in range(3)))
    good, bad = {1: 5000, 40: 3}, {90: 40, 30: 5}
    assert rules.choose_cutoff(good, bad, 0.005, 0.01) == 30 / rules.STEPS
    assert rules.choose_cutoff({1: 20}, bad, 0.005, 0.01) is None


def test_repeated_words_equal_a_plain_count():
    draw = random.Random(5)
    for _ in range(500):
        words = [draw.choice("abc") for _ in range(draw.randrange(12))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert rules.measures(" ".join(words).encode())[5] == len(inside)


def test_archive_of_another_crawler_is_read_in_full():
    # Made-up records of the kinds that crawlers write, with names in another case and no digests.
    def record(kind, block, uri="<urn:uuid:1>"):
        head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-RECORD-ID: {uri}\r\ncontent-length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>x</p>"
    archive = record("warcinfo", b"software: made up\r\n") + record("request", b"GET / HTTP/1.1\r\n\r\n") + record("response", page) + record("metadata", b"")
    found = list(warc.read_records(io.BytesIO(archive), keep_payload=True))
    assert [(r.payload, r.payload_bytes, r.payload_digest) for r in found] == [(b"<p>x</p>", 8, warc.payload_digest(b"<p>x</p>"))]
