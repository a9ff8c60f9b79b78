"""Licence scans: base phrases by place, and rules with suppression."""

import random
import re

import pytest

from farebox.llm import licenses


def found_in(text):
    return [(f.label, f.score) for f in licenses.findings(licenses.plain_words(text.encode()))]


def test_base_places_and_labels(spark):
    docs = [(1, "Released under the MIT License. See é GNU\nGeneral-Public  License!"), (2, None), (3, ""),
            (4, "permit license, gnu general public licenses"), (5, "x " * 9000 + "CC BY-NC 4.0 cc_by"),
            (6, "This work is licensed under the GNU General Public License, version 3."), (7, "All rights reserved.")]
    rows = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double")).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (2, 3, 7, "gpl,mit")
    assert (rows[2].n_words, rows[2].n_base, rows[2].first_word, rows[2].labels, rows[2].score) == (0, 0, None, "", 0.0)
    assert rows[4].n_base == 0 and rows[3].score == 0
    assert (rows[5].n_base, rows[5].first_word, rows[5].last_word) == (2, 9000, 9005)
    assert rows[5].labels == "cc-by,cc-by-nc"
    assert (rows[6].labels, rows[6].score) == ("gpl,gpl-3.0", 0.95)
    assert (rows[7].base_labels, rows[7].labels) == ("", "all-rights-reserved")


def test_surer_and_longer_findings_win():
    assert found_in("licensed under the Apache License, version 2.0. Mozilla Public License 2.0") == [
        ("apache-2.0", 0.95), ("mpl-2.0", 0.6)]
    assert found_in("SPDX-License-Identifier: MIT OR Apache-2.0") == [("mit", 0.99), ("apache-2.0", 0.99)]


@pytest.mark.parametrize("text, label", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met:", "bsd"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: ... 3. Neither the name of the copyright holder nor the names", "bsd-3-clause"),
    ("// SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2.0"),
    ("It is released under the BSD License.", "bsd"), ("This tool is licensed under the GPL.", "gpl"),
    ("a GPLv3 program", "gpl-3.0"), ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "cc-by-nc-sa"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License", "gpl-3.0")])
def test_common_statements(text, label):
    assert {label for label, _ in found_in(text)} == {label}


@pytest.mark.parametrize("text", [
    "We store the rows in PostgreSQL and use OpenSSL and zlib.", "Apache 2.4 serves pages of MIT, in JSON.",
    "The driver is available under Python and Ruby.", "A permit licensed drivers need; the boost was elastic."])
def test_software_and_places_are_no_licenses(text):
    assert found_in(text) == []


def test_every_rule_needs_its_keyword():
    assert len(licenses.rules()) > 300
    assert all(re.fullmatch("[a-z0-9 ]+", rule.keyword) for rule in licenses.rules())
    for label, keyword, sentence in licenses._entries(licenses.SENTENCES):
        assert keyword in sentence
    # A keyword is a part of every text that its rule can match: it stands in the name itself.
    for label, keyword, name in [*licenses._entries(licenses.NAMES), *licenses._entries(licenses.OTHER_MEANINGS)]:
        assert keyword in re.sub(r"[()?:|]", "", name), name


def test_places_match_a_search_word_by_word(spark):
    draw = random.Random(3)
    pieces = ["GNU", "general", "Public", "license", "apache", "License", "CC", "by", "MIT", "\u00e9", "x9", "cc by"]
    texts = ["".join(draw.choice(pieces) + draw.choice([" ", "-", "\n", ", ", "_"]) for _ in range(300)) for _ in range(20)]
    rows = [(i % 15, texts[i % 15]) for i in range(20)]
    for row in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id]))
        places = sorted(i for phrase in licenses.BASE for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (places[0], places[-1])
        assert all(0 <= f.first_word <= f.last_word < len(words) for f in row.findings)


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
