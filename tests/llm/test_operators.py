"""The corpus operators against brute-force versions, on rows built here.

All texts are made up for the tests, the personal data in them included.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rateweave.llm import (
    bwt,
    decontamination,
    language,
    licenses,
    line_dedup,
    mixing,
    passages,
    pii,
    quality,
    simhash,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, key string, n_removed string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ré", "su") for b in ("n", "ta", "x", "vo", "", "qu", "z")]


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice("    \n\t") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd texts, a repeated row and a null id."""
    rng = random.Random(3)
    texts = [prose(rng, rng.choice([3, 40, 200])) for _ in range(30)]
    texts += texts[:4] + [texts[5] + " kax", texts[6] + texts[7], "Kan " * 400, "kan " * 400]
    texts += [None, "", " \n\t", "x", "a" * 3000, "1 2 3", "\x00\x00"]
    found = [(i, t, "en", None if i % 7 == 0 else "s%d" % (i % 3), "k", "r") for i, t in enumerate(texts)]
    return [*found, found[8], (None, texts[9], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_linked(docs, rows, empty):
    got = simhash.near_duplicate_groups(docs).collect()
    prints = [(r[0], reference_simhash(r[1])) for r in rows]
    assert Counter((r.doc_id, r.fingerprint % (1 << 64)) for r in got) == Counter(prints)
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    first = {p: min(i for i, q in prints if q in group[p] and i is not None) for p in group}
    assert all(r.component_id == first[r.fingerprint % (1 << 64)] for r in got)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(first.values()))
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.keep_one_per_group(empty).count() == 0


def test_dense_cells_are_linked_like_pairs():
    rng = np.random.default_rng(1)
    members = np.unique(np.bitwise_xor.reduce(1 << rng.integers(0, 12, (200, 5)), axis=1).astype(np.uint64))
    reached, todo = {int(members[0])}, [int(members[0])]
    links = [(int(a), int(b)) for x, y in simhash._search(members, 2) for a, b in zip(x, y)]
    while todo:
        at = todo.pop()
        new = {b for a, b in links if a == at} | {a for a, b in links if b == at}
        todo += new - reached
        reached |= new
    assert len(links) < len(members) and reached == {int(m) for m in members if (int(m) ^ int(members[0])).bit_count() % 2 == 0}


def test_repeated_passages_match_counting_all_strings(docs, rows, empty, monkeypatch):
    size = 80
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    want = Counter()
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want[row[0], len(text), int(gone.sum()), kept] += 1
    for group in (1 << 22, 2000):  # all stretches of an anchor in one transform, or in several
        monkeypatch.setattr(passages, "GROUP_BYTES", group)
        got = passages.remove_repeats(docs, min_bytes=size).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == want
    assert passages.remove_repeats(empty).count() == 0


def test_transform_finds_repeated_strings():
    rng = random.Random(5)
    for _ in range(300):
        parts = ["".join(rng.choice("ab\0") for _ in range(rng.randint(0, 50))).encode() for _ in range(4)]
        seen = Counter(p[i : i + 9] for p in parts for i in range(len(p) - 8))
        repeated, leading = bwt.repeated_starts(parts, 9)
        for part, own in zip(parts, repeated):
            assert own.tolist() == [seen[part[i : i + 9]] > 1 for i in range(len(part) - 8)]
        assert sum(map(sum, leading)) == len(seen)


def test_lines_with_an_earlier_similar_line_go(docs, rows, empty):
    earlier, want = [], {}
    for row in sorted((r for r in set(rows)), key=lambda r: (r[0] is not None, r[0])):
        kept = []
        for line in (row[1] or "").split("\n"):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if not words or not any(len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        want[row[0]] = None if row[1] is None else "\n".join(kept)
    got = line_dedup.remove_repeated_lines(docs).collect()
    assert len(got) == len(rows) and all(r.text == want[r.doc_id] for r in got)
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_benchmark_words_match_all_windows(spark, docs, rows, empty):
    rng = random.Random(9)
    words = re.findall(r"\w+", rows[6][1])
    items = [(1, " ".join(words[4:40])), (2, prose(rng, 20)), (3, "KAX"), (4, None), (5, "..."), (1, "x"), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, w[j : j + 10]) for i, t in items for w in [split(t)] for j in range(max(1, len(w) - 9)) if w]
    want = Counter()
    for row in rows:
        own, hit, ids = split(row[1]), set(), set()
        for item, window in windows:
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    ids |= {item} - {None}
        want[row[0], len(own), len(hit), tuple(sorted(ids))] += 1
    found = decontamination.find_leaks(docs, benchmark)
    got = found.withColumn("hit", decontamination.words_in_spans(F.col("spans"))).collect()
    assert Counter((r.doc_id, r.n_words, r.hit, tuple(sorted(r["items"]))) for r in got) == want
    clean = decontamination.remove_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for (_, _, hit, _), n in want.items() if not hit)
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_quality_measures_and_host_verdicts(spark, docs, rows, empty):
    for r in quality.measure(docs).collect():
        words = (next(t for i, t, *_ in rows if i == r.doc_id) or "").split()
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeats = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeats)) or r.doc_id == len(rows) - 3
    good = "one two three four five six seven eight nine ten eleven"
    hosts = [(i, good if i % 10 else "", "fine") for i in range(100)] + [(i, "" if i % 10 else good, "bad") for i in range(100)]
    judged = quality.judge_documents(spark.createDataFrame(hosts, "doc_id int, text string, source string"))
    assert judged.where("kept").count() == 90
    assert quality.judge_documents(empty).count() == 0


def test_personal_data_by_check_and_context(docs, empty):
    text = "Mail a.b@c.example.org, card 4111 1111 1111 1111, not 4111 1111 1111 1112, ip 10.0.0.256 or 10.0.0.1"
    spans = [(s.kind, text[s.start : s.end]) for s in pii.find_spans(text)]
    assert spans == [("email", "a.b@c.example.org"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")]
    more = "IBAN GB82 WEST 1234 5698 7654 32; ssn 078-05-1120; 078-05-1120 parts; token = 'ab12cd34ef56ab78'"
    assert [s.kind for s in pii.find_spans(more)][:2] == ["iban", "national_id"]
    assert pii.find_spans(more)[-1].kind == "secret"
    assert pii.find_spans("GB83 WEST 1234 5698 7654 32") == []
    assert pii.find_personal_data(docs).count() == docs.count() and pii.find_personal_data(empty).count() == 0


@pytest.mark.parametrize(
    "account",
    ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"],
)
def test_account_numbers_end_before_the_next_word(account):
    # Published sample account numbers.
    for text in (f"IBAN {account} BIC CAIXESBB", f"{account} 12", f"AB12 3456 {account} {account}", account):
        found = [text[s.start : s.end] for s in pii.find_spans(text) if s.kind == "iban"]
        assert found == [account] * text.count(account)


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "ra", "tam"], "ee": ["ke", "re", "tem"]}
    text = lambda lang: " ".join(rng.choice(sounds[lang]) + rng.choice(sounds[lang]) for _ in range(60))
    labelled = [(i, text(lang), lang) for i, lang in enumerate(["aa", "ee"] * 40)]
    network = language.fit(spark.createDataFrame(labelled, "doc_id int, text string, lang string"))
    unseen = [(i, text(lang), lang) for i, lang in enumerate(["aa", "ee"] * 10)] + [(90, None, "und"), (91, "12 !", "und")]
    held_out = spark.createDataFrame(unseen, "doc_id int, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(held_out, network).collect()}
    assert got == {i: lang for i, _, lang in unseen}
    assert language.keep_identified(held_out, network).count() == 20
    assert language.identify_languages(held_out, language.fit(empty)).where("lang_pred <> 'und'").count() == 0


def test_documents_with_letters_stay_when_no_language_is_known(spark):
    texts = [(1, "some words", None), (2, "слово", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    unlabelled = spark.createDataFrame(texts, "doc_id int, text string, lang string")
    kept = language.keep_identified(unlabelled, language.fit(unlabelled))
    assert kept.columns == unlabelled.columns and {r.doc_id for r in kept.collect()} == {1, 2}


def test_every_labelled_language_is_learned(spark):
    labelled = spark.range(250).selectExpr("concat('text ', id) AS text", "concat('l', id) AS lang")
    sample = language.training_windows(labelled, "text", "lang", 0)
    assert sample.select("lang").distinct().count() == 250


def test_mix_reaches_target_shares(spark, docs, empty):
    many = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 18000, "big").otherwise("small").alias("source")
    )
    mixed = mixing.mix_sources(many, {"big": 1, "small": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 10000) < 500 for n in counts.values())
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(many, {"big": 1, "small": 1}).collect())
    draws = mixing.poisson_quantile(np.random.default_rng(0).random(200000), 900.0)
    assert abs(draws.mean() - 900) < 1 and abs(draws.var() - 900) < 15
    assert mixing.mix_sources(docs).columns == docs.columns and mixing.mix_sources(empty).count() == 0


def test_license_sentences_follow_ordered_rules(spark, docs, empty):
    full = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met: ..."
    texts = [(1, "Some text.\nReleased under the MIT License."), (2, full), (3, None), (4, "A licence?")]
    got = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert {r.doc_id: r.licenses for r in got} == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: [], 4: []}
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(empty).count() == 0


# License notices as their authors ask to have them written, and the license of each.
NOTICES = [
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."),
    ("GPL-2.0-or-later", " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version."),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the\nGNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This library is distributed under the LGPL v3."),
    ("AGPL-3.0-or-later", "it under the terms of the ... You can modify it under the terms of the GNU Affero General Public License as\npublished by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version."),
    ("GPL-2.0-or-later", "Released under the GPLv2+."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this\nsoftware and associated documentation files (the "Software"), to deal in the\nSoftware without restriction, including without limitation the rights to use'),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Intro.\n\nThe MIT License (MIT)\n\nCopyright"),
    ("MIT", "## License\n\nMIT"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n1. ...\n3. Neither the name of the University nor the names of its contributors\n   may be used to endorse or promote products derived from this software\n   without specific prior written permission."),
    ("BSD-2-Clause", "This file is licensed under the BSD 2-Clause License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("all-rights-reserved", "(c) Somebody. All rights reserved."),
    ("GPL-3.0-only", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n... combine any covered work with a work licensed\nunder version 3 of the GNU Affero General Public License into a single\n... modify\n    it under the terms of the GNU General Public License as published by\n    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version."),
    ("Apache-2.0,MIT", "Licensed under the MIT license or the Apache License 2.0, as you like."),
    ("", "We compared the MIT license with the GNU General Public License, version 3. MIT is a university."),
]


def test_original_license_notices_are_recognised(spark):
    rows = [(i, text) for i, (_, text) in enumerate(NOTICES)]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [",".join(sorted(got[i].licenses)) for i, _ in rows] == [name for name, _ in NOTICES]
    assert all(None not in r.sentences for r in got.values())


def test_url_rules_and_learned_templates(spark):
    urls = [(i, f"http://H.example/spam/{i}?q", True) for i in range(40)]
    urls += [(i, f"http://h.example/news/{i}#x", False) for i in range(40, 80)]
    urls += [(90, "https://h.example/spam/new99", None), (91, "https://h.example/news/new99", None)]
    urls += [(92, None, None), (93, "no scheme", None), (94, "http://a.b.net/en/1", None), (95, "http://b.net", None)]
    pages = spark.createDataFrame(urls, "page_id int, url string, bad boolean")
    got = url_filter.judge_urls(pages, [("net/", "block"), ("b.net/en/", "allow")], label="bad").collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(urls) and found[90] == ("h.example", "/spam/new99", None, "block")
    assert found[91][3] == "allow" and found[92] == found[93] == ("", "", None, "allow")
    assert found[94] == ("a.b.net", "/en/1", "b.net/en/", "allow") and found[95][2] is None
    assert url_filter.judge_urls(pages.limit(0), []).count() == 0
