import hashlib
import random
import re
import time

from effectlab.llm import personal_data as pd

DOCS = "doc_id long, text string, base string, email long, kind string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


# Contact data, addresses and card numbers made up for the tests.
TEXTS = [
    "", None, "jo@example.com", "é 😀 a.b+c@mail-1.example.com_x@y.z. 10.0.0.1 300.1.1.1 1.2.3.4.5 001.02.3.0255",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 42", "call +1 (555) 234-5678 or +49.30.1234567- and +12",
    "@@ a@b a@b..c x@y.zz..w@q.r.", "9" * 5000 + " " + "a" * 20_000, "a@b" + ".c" * 8000, "1.1.1.1 " * 300 + "é" * 100_000,
    "+1 +1 +1 555 555 5555 5 4 3", "1.2.3.4" * 3, "12-34 56--78 " + "0" * 13, "tel (555) 234-5678, version 555-234-5678",
]


def test_rules_equal_plain_patterns(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], "x", 1, "y")], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = pd.personal_data_of_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        base = brute(TEXTS[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), r.doc_id
        assert [r[f"n_{k}"] for k in PLAIN] == [sum(b.startswith(k) for b in base) for k in PLAIN]
        assert set(base) <= set(filter(None, r.spans.split(",")))


def test_votes_add_spans_that_look_personal(spark):
    texts = [f"you can mail to jo{i}@example.com or call +1 (555) 234-{1000 + i} at noon" for i in range(60)]
    texts += [f"invoice 155-034-{1000 + i} was paid" for i in range(30)]
    texts += ["please mail jo (at) example (dot) com", "phone (555) 234-5678", "order 155-034-9999"]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    assert [x.kind for x in rows[90].spans] == ["email"] and not rows[90].base
    assert [x.kind for x in rows[91].spans] == ["phone"] and not rows[91].base
    assert not rows[92].spans and not rows[70].spans


def test_added_spans_of_all_kinds(spark):
    """Contact and card data made up for the test, next to numbers of other kinds."""
    rng = random.Random(5)
    n = lambda k: "".join(rng.choice("23456789") for _ in range(k))

    def card():
        digits = "4" + n(14)
        return next(digits + c for c in "0123456789" if valid("card", digits + c))

    dotted = lambda x: ".".join(x[i : i + 4] for i in range(0, 16, 4))
    plain = {
        "email": lambda: f"mail jo{n(3)}@example.com", "ip": lambda: f"login from 10.{rng.randrange(200)}.7.{rng.randrange(200)}",
        "card": lambda: f"paid with card {card()}", "phone": lambda: f"call +1 {n(3)} {n(3)} {n(4)}",
    }
    loose = {
        "email": [lambda: f"mail jo{n(3)} (at) example (dot) com"], "ip": [lambda: f"login from 10[.]{rng.randrange(200)}[.]7[.]{rng.randrange(200)}"],
        "card": [lambda: f"paid with card {dotted(card())}"],
        "phone": [
            lambda: f"call {n(3)}-{n(3)}-{n(4)}", lambda: f"appelez le 06 {n(2)} {n(2)} {n(2)} {n(2)}", lambda: f"Telefon 030/{n(7)}",
            lambda: f"teléfono 6{n(2)} {n(3)} {n(3)}",
        ],
    }
    others = [lambda: f"invoice 1{n(2)}-0{n(2)}-{n(4)}", lambda: f"order 1234_5678_{n(4)}_{n(4)}", lambda: f"version {n(1)}[.]{n(3)}[.]999[.]{n(3)}", lambda: f"page {n(3)} of {n(4)}"]
    rows = [(k, f()) for k, f in plain.items() for _ in range(60)]
    rows += [(k, f()) for k, own in loose.items() for f in own for _ in range(25)]
    rows += [(None, f"{f()} is noted") for f in others for _ in range(25)]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, (_, t) in enumerate(rows)], DOCS)
    right = wrong = 0
    for r in pd.find_personal_data(docs).collect():
        kind, added = rows[r.doc_id][0], [x.kind for x in r.spans if x not in r.base]
        right += added == [kind]
        wrong += bool(added) and added != [kind]
    assert right >= 0.9 * 25 * 7 and wrong <= 0.05 * right


def test_time_is_linear_in_long_texts(spark):
    texts = ["12 345 6789, " * 400_000, "jo@example.com 10.0.0.1 " * 40_000]
    begun = time.monotonic()
    rows = pd.find_personal_data(spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], DOCS)).collect()
    assert sorted(len(r.base) for r in rows) == [0, 80_000]
    assert time.monotonic() - begun < 60


def test_reliable_labelers_are_told_from_poor_ones():
    patterns = [((1, 1, 1), 400), ((1, 1, -1), 380), ((-1, -1, 1), 410), ((-1, -1, -1), 390), ((1, -1, 1), 20), ((-1, 1, -1), 20)]
    belief = pd.reliabilities(patterns)
    assert belief[1, 1, -1] > 0.9 and belief[-1, -1, 1] < 0.1


def test_no_documents(spark):
    assert pd.find_personal_data(spark.createDataFrame([], DOCS)).count() == 0
