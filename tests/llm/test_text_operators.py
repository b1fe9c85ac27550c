"""Tokenizer, quality classifier, language ID and license scan on small rows; all texts are made up for the tests."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowscope.llm import bpe, language_id, license_scan, quality

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "!"), (5, "word " * 20000), (5, "word " * 20000), (None, "a b")]


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark)


@pytest.fixture(scope="module")
def small_steps(ranks):
    return bpe.TreeEncoder(ranks, leaf=2, window=1)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aest'rvlmd  \n\t.,!19é中。́ \x1c\x85")), max_size=60) | st.text(max_size=40))
def test_tree_encoding_equals_the_library(small_steps, text):
    text = text.encode("utf-8", "ignore").decode()
    ids = small_steps.encode(text)
    assert ids.tolist() == small_steps.library.encode_ordinary(text)
    assert small_steps.decode(ids).decode() == text


def test_long_runs(ranks):
    encoder = bpe.TreeEncoder(ranks)
    for text in ("a" * 30000, "x " + " " * 30000 + "y", "12" * 9000 + "'ll" * 3000, "don't stop. " * 4000):
        assert encoder.encode(text).tolist() == encoder.library.encode_ordinary(text)
    blank = " " * 300_000 + "x"  # too long for the library's splitter in one piece
    assert encoder.decode(encoder.encode(blank)).decode() == blank


def test_encode_and_decode_documents(documents, ranks):
    rows = bpe.decode_documents(bpe.encode_documents(documents(ODD), ranks), ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in rows) == Counter((i, t or "") for i, t in ODD)
    assert bpe.encode_documents(documents([]), ranks).count() == 0


def test_quality_separates_held_out_texts(spark, documents):
    draw = random.Random(1)
    words = ["tree", "river", "stone", "walks", "under", "the", "a", "quiet", "and"]
    rows = []
    for i in range(600):
        text = [draw.choice(words) for _ in range(draw.randint(5, 60))]
        rows.append((i, " ".join(w + "$$$" for w in text) if i % 4 == 0 else " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(600)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality.train_quality(documents(rows + ODD), labels)
    got = quality.score_quality(documents(rows + ODD), model).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows + ODD)
    assert all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= 0.7) == (r.doc_id % 4 != 0) for r in got if r.doc_id is not None and r.doc_id > 5]
    assert sum(right) > 0.98 * len(right)
    kept = quality.keep_good(documents(rows), model)
    assert kept.columns == documents([]).columns and 430 < kept.count() < 460


def test_quality_scores_keep_the_shares_of_all_labels(spark, documents):
    draw = random.Random(3)
    # Nine of ten texts are good, and half of the words say nothing about it.
    good = [draw.random() < 0.9 for _ in range(3000)]
    rows = [(i, " ".join(draw.choices(["tree", "stone", "river"] + ["leaf" if g else "rust"] * draw.randint(0, 1), k=6)))
            for i, g in enumerate(good)]
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    for rows_per_class in (150, 3000):
        model = quality.train_quality(documents(rows), labels, rows_per_class)
        scores = [r.score for r in quality.score_quality(documents(rows), model).collect()]
        assert abs(sum(scores) / len(scores) - 0.9) < 0.04


def test_quality_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_quality(documents([(1, "a")]), none)
    assert [r.score for r in quality.score_quality(documents([(1, "a")]), model).collect()] == [0.5]


def test_languages(documents):
    english = "the house on the hill was there when they came with the others and then this was the end of that"
    german = "das haus auf dem berg stand noch da als sie mit den anderen kamen und dann war es auch schon vorbei"
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices((english if i % 2 else german).split(), k=30)), "en" if i % 2 else "de")
            for i in range(60)]
    profiles = language_id.train_profiles(documents([*rows, (99, None, "en"), (98, "x", None), (97, "", "en")]))
    got = {r.doc_id: r for r in language_id.identify_languages(documents([*rows, *ODD, (80, "123 456")]), profiles).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i > 5)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1, 2, 3, 4, 80))
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language_id.train_profiles(documents([]))
    assert language_id.identify_languages(documents([(1, "text")]), empty).first().lang_pred == "und"


def test_out_of_place_distance_by_hand():
    from numpy import array
    profiles = language_id.Profiles({"x": array([30, 10, 20])})
    # 10 is one place off, 30 is one place off, 99 is missing.
    assert profiles.distance(array([10, 30, 99]), "x") == (1 + 1 + language_id.PROFILE_SIZE) / 3


def test_license_notices(documents):
    rows = [(i, f"Some words before.\n{text}\nAnd more after.") for i, (_, text) in enumerate(license_scan.TEMPLATES)]
    got = license_scan.find_licenses(documents(rows)).collect()
    assert {r.doc_id: r.license for r in got} == {i: name for i, (name, _) in enumerate(license_scan.TEMPLATES)}
    assert len(got) == len(rows) and all(r.differences == 0 for r in got)
    texts = dict(rows)
    assert all(license_scan.TEMPLATES[r.doc_id][1].startswith(texts[r.doc_id][r.start:r.start + r.length]) for r in got)


def test_license_wording_must_agree(documents):
    changed = license_scan.TEMPLATES[9][1].replace("version 3", "version 7")
    long = license_scan.TEMPLATES[10][1].replace("published", "issued")
    rows = [(1, changed), (2, long), (3, "He lost his driving license last year."), (4, "license"), *ODD,
            (6, "Released under the MIT License. " * 3 + "Licensed under CC BY-NC 4.0.")]
    got = license_scan.find_licenses(documents(rows)).collect()
    assert Counter((r.doc_id, r.license) for r in got) == {(2, "GPL-3.0-or-later"): 1, (6, "MIT"): 3, (6, "CC-BY-NC-4.0"): 1}
    assert next(r.wording for r in got if r.doc_id == 2) == "-published +issued"


GNU_HEADER = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as "
              "published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions "
       "in binary form must reproduce the above copyright notice.\n{}THIS SOFTWARE IS PROVIDED BY THE AUTHOR")
ENDORSE = "3. Neither the name of the author may be used to endorse or promote products.\n"


@pytest.mark.parametrize(("text", "license"), [
    (GNU_HEADER.format("General Public License", 2), "GPL-2.0-or-later"),
    (GNU_HEADER.format("General Public License", 3), "GPL-3.0-or-later"),
    (GNU_HEADER.format("Affero General Public License", 3), "AGPL-3.0-or-later"),
    (GNU_HEADER.format("Lesser General Public License", 3), "LGPL-3.0-or-later"),
    (GNU_HEADER.format("Lesser General Public License", "2.1"), "LGPL-2.1-or-later"),
    ("It is licensed under the GNU General Public License, version 3 or later.", "GPL-3.0-or-later"),
    ("This project is licensed under the terms of the MIT license.", "MIT"),
    ("It is released under the terms of the GNU General Public License, version 2.", "GPL-2.0-only"),
    ("Text is available under the Creative Commons Attribution-ShareAlike 4.0 License.", "CC-BY-SA-4.0"),
    ("Licensed under GPLv3.", "GPL-3.0-only"),
    ("Licensed under the LGPL v2.1 or later.", "LGPL-2.1-or-later"),
    (BSD.format(""), "BSD-2-Clause"),
    (BSD.format(ENDORSE), "BSD-3-Clause"),
    ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
    ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", "(GPL-2.0-only WITH Linux-syscall-note) OR MIT"),
])
def test_licenses_with_similar_wording(text, license):
    found = license_scan.Scanner(license_scan.TEMPLATES).scan(f"Before.\n{text}\nAfter.")
    assert [f.license for f in found] == [license]


def test_templates_of_the_caller_need_no_usual_word(documents):
    own = [("Unlicense", "This is free and unencumbered software released into the public domain."),
           ("GPL-3.0-or-later", license_scan.TEMPLATES[10][1])]
    rows = [(1, f"Some words. {own[0][1]}"), (2, GNU_HEADER.format("Affero General Public License", 3)), *ODD]
    assert [(r.doc_id, r.license) for r in license_scan.find_licenses(documents(rows), own).collect()] == [(1, "Unlicense")]
