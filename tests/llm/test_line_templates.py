"""Recurring line templates, on texts made up for the tests."""

import random

from fitloom.llm import line_templates
from fitloom.llm.common import row_keys


def _prose(rng, words=14):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))


def _docs():
    rng = random.Random(1)
    rows = []
    for i in range(40):
        own = [_prose(rng, rng.randint(9, 30)) for _ in range(4)]
        lines = [own[0], f"Printed on page {i} of the big town paper by {_prose(rng, 1)}", *own[1:3], "", "All rights reserved.", own[3]]
        rows.append((i, "\n".join(lines), 1, f"extra{i}"))
    return rows


def test_recurring_templates_go_and_prose_stays(spark):
    rows = _docs()
    copied = "\n".join(_prose(random.Random(7), 20) for _ in range(5))
    rows += [(100 + i, copied, 2, "copy") for i in range(30)]
    rows += [(None, None, None, None), (500, "", 0, None), (501, "All rights reserved.", 3, None), (3, rows[3][1], 1, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, line string")
    out = line_templates.drop_recurring_lines(docs, least=10)
    assert out.columns == docs.columns and out.dtypes == docs.dtypes
    got = {(r.doc_id, r.line): r for r in out.collect()}
    assert len(got) == len(rows)
    assert got[(0, "extra0")].text == rows[0][1]  # the first document keeps them
    for i in range(1, 40):
        lines = rows[i][1].split("\n")
        assert got[(i, f"extra{i}")].text == "\n".join([lines[0], *lines[2:5], lines[6]])
        assert got[(i, f"extra{i}")].n_chars == len(got[(i, f"extra{i}")].text)
    assert got[(3, "again")].text == got[(3, "extra3")].text
    assert all(r.text == copied for r in out.where("line = 'copy'").collect())  # copies are not boilerplate
    assert got[(None, None)].text is None and got[(500, None)].text == "" and got[(501, None)].text == ""
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_copies_do_not_shield_a_recurring_line(spark):
    rng = random.Random(3)
    shared = "Read more stories in our town paper."
    rows = [(i, "\n".join([_prose(rng, 12 + i), shared, _prose(rng, 9)])) for i in range(12)]
    copied = [_prose(rng, 20), _prose(rng, 25)]
    rows += [(100 + i, "\n".join([copied[0], shared, copied[1]])) for i in range(90)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), least=10).collect()}
    assert got[0] == rows[0][1]
    assert all(got[i] == text.replace(f"{shared}\n", "") for i, text in rows[1:])


def test_pages_of_one_source_are_told_apart_by_their_own_lines(spark):
    rng = random.Random(4)
    shared = ["Home News Sport Weather", _prose(rng, 60), "Written and printed in our town", _prose(rng, 50)]
    rows = [(i, "\n".join([*shared[:2], _prose(rng, 20), *shared[2:]])) for i in range(15)]
    article = [_prose(rng, 30).split() for _ in range(12)]
    for i in range(200):  # copies with one word changed
        words = [list(line) for line in article]
        words[i % 12][rng.randrange(30)] = _prose(rng, 1)
        rows.append((100 + i, "\n".join(map(" ".join, words))))
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), least=10).collect()}
    assert got[0] == rows[0][1]
    assert all(got[i] == rows[i][1].split("\n")[2] for i in range(1, 15))
    assert all(got[i] == text for i, text in rows[15:])


def test_line_hash_is_that_of_the_filter(spark):
    docs = spark.createDataFrame([(1, "é one\n two 3 x\n\n é one")], "doc_id long, text string")
    got = {r.line for r in line_templates.parse_documents(docs, 4).select("line").collect()}
    want = {r[0] for r in docs.selectExpr("explode(split(text, '\\n')) t").where("trim(t) <> ''")
            .selectExpr("xxhash64(t) ^ (-9223372036854775807L - 1L)").collect()}
    assert got == want and len(row_keys()) == 2
