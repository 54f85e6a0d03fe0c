import re
from collections import Counter

import pytest

from effectlab.llm import quality_rules as q

WORD = r"[^\x20\x09-\x0D]+"
PROSE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
TEXTS = [
    PROSE, None, "", " \t\n ", "a b c", "one two three " * 40, PROSE.upper(), PROSE.replace(" ", " ## "), "a b c a b c d",
    "\n".join([PROSE, "same line here"] + ["same line here"] * 30), "é\xa0ö x\x0by\x0cz " * 20, "12 34 " * 9 + " ".join(map(str, range(99))),
    "w" * 100_000, PROSE + " x" * 50_000, "\n\n \n\t\n", "𝔘𝔫𝔦 " * 60, "\n".join(f"{PROSE} {i}" for i in range(500)), "x x x x", "x x x",
]


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    windows = list(zip(words, words[1:], words[2:]))
    seen, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside |= {i, i + 1, i + 2}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, "rejected_by", ["x"]) for i, t in enumerate(TEXTS)] + [(None, PROSE, 7, "", None), (0, PROSE, 7, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, rejected_by string, words array<string>").repartition(3)


def test_measures_equal_plain_counts(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = q.rule_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        own = measured(TEXTS[r.doc_id or 0])
        assert tuple(r[c] for c in q.REPORT) == own, r.doc_id
        assert r.base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0])
        assert not (r.base_failed and r.kept)
    assert {r.doc_id for r in rows if r.kept} == {0, None}


@pytest.mark.parametrize("rules", [tuple(q.RULES), tuple(reversed(q.RULES)), ("capitals",), ()])
def test_order_and_report_do_not_change_the_verdict(docs, rules):
    short = {r.doc_id: r.rejected_by for r in q.judge(docs, rules).collect()}
    whole = {r.doc_id: r.rejected_by for r in q.judge(docs, rules, report=q.REPORT).collect()}
    assert {k for k, v in short.items() if v} == {k for k, v in whole.items() if v}
    assert {v for v in short.values() if v} <= set(rules)
    if rules == ("capitals",):
        assert [k for k, v in short.items() if v] == [6]


def test_cheap_rules_that_reject_much_come_first(spark, monkeypatch):
    slow = lambda m: q.F.size(q.F.filter(q.F.sequence(q.F.lit(1), q.F.length("text") * 300), lambda i: i % 7 == 3)) < 0
    monkeypatch.setitem(q.RULES, "slow and useless", slow)
    docs = spark.createDataFrame([(i, PROSE if i % 2 else "too short") for i in range(300)], "doc_id long, text string")
    assert q.order_of_rules(docs, ["slow and useless", "too short"]) == ["too short", "slow and useless"]


def test_no_documents(docs):
    assert q.judge(docs.limit(0), report=q.REPORT).collect() == []
