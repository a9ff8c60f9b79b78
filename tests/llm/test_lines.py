"""Recurring lines: dropped by template, but for the first document's."""

from farebox.llm.lines import drop_recurring_lines


def test_templates_recur_with_other_fields(spark):
    share = "Posted by {} on day {} in our forum, please read all of the rules first"
    names = ["Ann", "Bo", "Cy", "Di", "Ed"]
    docs = [(i, f"own text {'abcdefgh'[i]} of this one\n{share.format(names[i], i)}\n\nCall 555-{i} now\r\nend") for i in range(5)]
    docs += [(10, None), (11, ""), (12, "end\nend\nx"), (None, "end"), (13, "word " * 9000), (14, "a" * 99999)]
    rows = drop_recurring_lines(spark.createDataFrame([(*d, "clash", 3) for d in docs],
                                                      "doc_id long, text string, line string, n_lines int"), many=5).collect()
    found = {r.doc_id: r for r in rows}
    assert found[0].text == docs[0][1] and found[0].n_dropped == 0
    for i in range(1, 5):
        assert found[i].text == f"own text {'abcdefgh'[i]} of this one\n"
        assert (found[i].n_lines, found[i].n_dropped) == (5, 3)
    assert (found[10].text, found[10].n_lines, found[11].text, found[None].text) == (None, 0, "", "end")
    assert found[12].text == "x" and found[13].text == docs[-2][1] and found[14].text == docs[-1][1]
    assert {r.line for r in rows} == {"clash"}


def test_few_documents_keep_their_lines(spark):
    docs = spark.createDataFrame([(i, "same line here") for i in range(9)], "doc_id long, text string")
    assert {r.text for r in drop_recurring_lines(docs).collect()} == {"same line here"}
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_short_lines_with_variable_words_and_other_spacing(spark):
    names = ["Ann", "Bo", "Cy", "Di", "Ed"]
    # Addresses and ids are made up for the test.
    lines = [f"Contact: {n.lower()}@{n}.example\nSource: https://{n}.example/{n}\nCommit {c}{i}f{c}\nAll{' ' * (i + 1)}rights\treserved\r\n"
             f"This page was written by {n} for everyone" for i, (n, c) in enumerate(zip(names, "abcde"))]
    docs = spark.createDataFrame([(i, f"{text}\nmy {names[i]} text") for i, text in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_recurring_lines(docs, many=5).collect()}
    assert found == {0: f"{lines[0]}\nmy Ann text"} | {i: f"my {names[i]} text" for i in range(1, 5)}
