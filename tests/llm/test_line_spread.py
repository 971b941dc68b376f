"""Boilerplate lines go, copies of whole documents and rare lines stay."""

from texts import words

from farebox.llm.line_spread import remove_boilerplate

SCHEMA = "doc_id long, text string, source string, n_lines string"


def test_lines_on_many_sites_are_removed(spark):
    rows = []
    for i in range(40):
        own = [" ".join(words(i * 10 + k, 12)) for k in range(4)]
        spread = ["  All rights reserved. "] if i < 12 else []
        few = ["Only nine sites say this."] if i < 9 else []
        rows.append((i, "\n".join([own[0], *spread, "", *few, *own[1:]]), f"site{i}", "x"))
    copy = "\n".join(" ".join(words(900 + k, 10)) for k in range(3))
    rows += [(100 + i, copy, f"site{i}", "x") for i in range(15)]
    rows += [(200, None, "site1", "x"), (201, "", None, "x"), (202, "All rights reserved.", None, "x"), rows[0]]
    found = remove_boilerplate(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "source", "n_lines", "n_removed_lines"]
    result = found.collect()
    assert len(result) == len(rows)
    for row in result:
        before = next(r[1] for r in rows if r[0] == row.doc_id)
        if row.doc_id < 12:
            assert row.n_removed_lines == 1
            assert row.text == before.replace("  All rights reserved. \n", "")
        else:
            assert row.text == before and row.n_removed_lines == 0


def test_short_pages_lose_their_boilerplate(spark):
    menu, notice = "Home, news, contact and a search of all pages", "All rights reserved by the owners of this site."
    long = [(i, "\n".join([menu, *(" ".join(words(i * 10 + k, 20)) for k in range(3)), notice][i % 2 :]), f"site{i}", "x") for i in range(40)]
    short = [(100 + i, f"{menu}\nown {i}\n{notice}", f"site{i}", "x") for i in range(3)]
    short += [(110 + i, f"own {i}\n{notice}", f"site{i}", "x") for i in range(3)]
    story = [" ".join(words(900 + k, 10)) for k in range(8)]
    near = [(200 + i, "\n".join(f"changed {i}" if k == i % 8 else line for k, line in enumerate(story)), f"site{i}", "x") for i in range(32)]
    found = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(long + short + near, SCHEMA)).collect()}
    assert [found[100 + i].text for i in range(3)] == [found[110 + i].text for i in range(3)] == ["own 0", "own 1", "own 2"]
    assert all(found[i].text == text for i, text, *_ in near)


def test_no_documents(spark):
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
