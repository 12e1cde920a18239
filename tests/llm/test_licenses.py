import pytest

from eventide.llm.licenses import TEMPLATES, LicenseModel, labelled_paragraphs, license_notices


@pytest.fixture(scope="module")
def model():
    return LicenseModel(labelled_paragraphs())


def test_families_of_varied_notices(model, make_docs):
    notices = [(f, t) for f, own in TEMPLATES.items() for t in own]
    docs = make_docs([(i, f"first line\nNote: {t.upper()}!\nlast line") for i, (_, t) in enumerate(notices)])
    rows = {r.doc_id: r for r in license_notices(docs, model).collect()}
    assert all(r.line == 1 for r in rows.values())
    assert sum(rows[i].family == f for i, (f, _) in enumerate(notices)) >= len(notices) - 1


def test_ordinary_sentences_are_unknown(model, make_docs):
    german = "der Wagen fährt heute mit den Leuten in die Stadt\nLicensed under the Apache License, Version 2.0."
    docs = make_docs([(1, "He renewed his driving license last week"), (2, "No word of it"), (3, "A licence for the boat is needed by anyone who rows"), (4, german)])
    assert sorted((r.doc_id, r.family) for r in license_notices(docs, model).collect()) == [(1, "unknown"), (3, "unknown"), (4, "Apache-2.0")]


MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""


def test_notices_wrapped_over_lines(model, make_docs):
    words = "the boat went down the river and nobody saw it again. " * 40
    docs = make_docs([
        (1, f"first line\n\n{MPL}\n\nint x;"), (2, f"#!/bin/sh\n#\n{GPL}\n#\n"), (3, "Some words. All rights\nreserved."),
        (4, f"{words}Released under the MIT License. {words}"), (5, "He renewed his driving license\nReleased under the MIT License"),
        (6, GPL.replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1")),
    ])
    rows = license_notices(docs, model).orderBy("doc_id", "line").collect()
    found = {i: [(r.line, r.family) for r in rows if r.doc_id == i] for i in range(1, 7)}
    assert found[1] == [(3, "MPL-2.0")]
    assert found[2] == [(2, "GPL-3.0")]
    assert found[3] == [(0, "all rights reserved")]
    assert found[4] == [(0, "MIT")]
    assert found[5] == [(0, "MIT")]
    assert found[6] == [(0, "LGPL")]


def test_line_breaks_change_nothing(model, make_docs):
    calm = ("the boat went down the river and nobody saw it again " * 9).split()
    own = [TEMPLATES[f][0].split() for f in ("MIT", "Apache-2.0", "GPL-2.0")]
    words = [*calm, *own[0], *calm[:9], *own[1], *calm, *own[2], *calm]
    docs = make_docs([(n, "\n".join(" ".join(words[i : i + n]) for i in range(0, len(words), n))) for n in (1, 3, 7, 20, 1000)])
    rows = license_notices(docs, model).collect()
    assert {n: sorted(r.family for r in rows if r.doc_id == n) for n in (1, 3, 7, 20, 1000)} == dict.fromkeys((1, 3, 7, 20, 1000), ["Apache-2.0", "GPL-2.0", "MIT"])


def test_odd_rows(model, odd_docs, make_docs):
    assert license_notices(odd_docs, model).count() == 0
    assert license_notices(make_docs([]), model).count() == 0
    twice = make_docs([(1, "All rights reserved."), (1, "All rights reserved."), (None, "All rights reserved.")])
    assert [r.family for r in license_notices(twice, model).collect()] == ["all rights reserved"] * 3
