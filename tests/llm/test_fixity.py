import random
from collections import defaultdict

import pytest

from effectlab.llm import fixity

PAGES = "page_id long, url string, html string, record string, slot int"


def archive(spark, pages):
    return fixity.archive_records(spark.createDataFrame([(k, u, h, "x", 1) for k, u, h in pages], PAGES))


def test_damage_is_located(spark):
    pages = {i: (i, f"http://a.example/{i}", "é" * (i % 50)) for i in range(0, 20_000, 7)}
    copy = dict(pages)
    copy[14] = (14, "http://a.example/14", "é" * 15)
    copy[9800] = (9800, None, copy[9800][2])
    del copy[0], copy[19_999 // 7 * 7]
    copy[5] = (5, None, None)
    copy[1_000_000] = (1_000_000, "u", "x")
    found = {r.record_id: r for r in fixity.audit(archive(spark, pages.values()), archive(spark, copy.values())).collect()}
    assert {k: r.damage for k, r in found.items()} == {
        14: "altered", 9800: "altered", 0: "missing", 19_999 // 7 * 7: "missing", 5: "added", 1_000_000: "added"
    }
    records = {r.record_id: bytes(r.record) for r in archive(spark, pages.values()).collect()}
    file = b"".join(records[i] for i in sorted(records) if i >> fixity.FILE_BITS == found[9800].file)
    assert file[found[9800].start :][: found[9800].size] == records[9800]


@pytest.mark.parametrize("pages", [[], [(None, None, None)], [(3, "u", "x" * 300_000), (3, "u", "x"), (3, "u", "x")]])
def test_equal_copies_have_no_damage(spark, pages):
    assert fixity.audit(archive(spark, pages), archive(spark, pages[::-1])).count() == 0
    assert fixity.audit(archive(spark, pages), archive(spark, [])).count() == len({p[0] for p in pages})


def test_damage_equals_a_comparison_of_all_records(spark):
    rng = random.Random(4)
    pages = [(rng.choice([None, rng.randrange(9_000), rng.randrange(1 << 45)]), f"u{i}", f"page {i}") for i in range(400)]
    pages += rng.sample(pages, 20)
    copy = [(k, u, h + "!" * (rng.random() < 0.1)) for k, u, h in pages if rng.random() > 0.05] + [(None, "new", None), (77_777, "new", "")]
    ours, theirs = archive(spark, pages), archive(spark, copy)

    def records(table):
        found = defaultdict(list)
        for r in table.collect():
            found[r.record_id].append(bytes(r.record))
        return {k: sorted(v) for k, v in found.items()}

    a, b = records(ours), records(theirs)
    assert len(a) == len({(k, u if k is None else None) for k, u, _ in pages})
    expected = {k: "missing" if k not in b else "added" if k not in a else "altered" for k in a.keys() | b.keys() if a.get(k) != b.get(k)}
    assert {r.record_id: r.damage for r in fixity.audit(ours, theirs).collect()} == expected
