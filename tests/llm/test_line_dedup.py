from eventide.llm.line_dedup import drop_shared_lines


def texts(df):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


def test_shared_lines_stay_in_the_first_document(make_docs):
    docs = make_docs([
        (3, "A shared line here\nown words of three\nshort"),
        (1, "first own line\n  a SHARED line here\t\nshort\na shared line here"),
        (2, "a shared line here"),
        (4, "repeated only inside\nrepeated only inside"),
        (5, "É shared line too\nabcdefghi"), (6, "é shared line too\nabcdefghi"),
    ])
    assert texts(drop_shared_lines(docs)) == {
        1: ("first own line\n  a SHARED line here\t\nshort\na shared line here", 4, 0),
        2: ("", 1, 1),
        3: ("own words of three\nshort", 3, 1),
        4: ("repeated only inside\nrepeated only inside", 2, 0),
        5: ("É shared line too\nabcdefghi", 2, 0), 6: ("é shared line too\nabcdefghi", 2, 0),
    }


def test_threshold_of_documents(make_docs):
    docs = make_docs([(i, "held by three documents") for i in (1, 2, 3)] + [(i, "held by two documents") for i in (4, 5)])
    assert {i: t[2] for i, t in texts(drop_shared_lines(docs, min_docs=3)).items()} == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_odd_rows(odd_docs, make_docs):
    found = drop_shared_lines(odd_docs)
    assert set(found.columns) == {*odd_docs.columns, "n_dropped"}
    rows = texts(found)
    assert found.count() == odd_docs.count()
    assert rows[1] == rows[2] == ("", 1, 0) and rows[8] == ("\n\n\n", 4, 0)
    assert rows[5][2] == 0 and rows[6] == ("", 1, 1)
    assert drop_shared_lines(make_docs([])).count() == 0
