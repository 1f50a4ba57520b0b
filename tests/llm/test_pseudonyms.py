"""Pseudonyms of numbers: spellings, valid ranges and no collisions.  All personal data is made up for the tests."""

import re

from voltspan.llm.pseudonyms import pseudonymize


def _replaced(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(pseudonymize(rows, "key").collect(), key=lambda r: r.doc_id)]


def test_spellings_share_a_pseudonym(spark):
    same = [["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
            ["(212) 555-0100", "212-555-0100", "+1 212.555.0100"], ["Bob@Example.org", "bob@example.org"]]
    texts = [text for group in same for text in group]
    got = dict(zip(texts, _replaced(spark, texts)))
    for group in same:
        plain = {re.sub(r"^\+1|[^0-9a-z@]", "", got[text]) for text in group}
        assert len(plain) == 1 and plain != {re.sub(r"[^0-9a-z@]", "", group[0].lower())}
    for text in texts[:6]:
        assert re.sub("[0-9]", "0", got[text]) == re.sub("[0-9]", "0", text)


def test_numbers_stay_valid_and_apart(spark):
    security = [f"{area:03}-{group:02}-{serial:04}" for area in [*range(1, 900, 7), 665, 667, 899] if area != 666
                for group, serial in ((1, 1), (99, 9999), (45, 6789))]
    phones = [f"{area}-{exchange}-{last:04}" for area in range(200, 1000, 37) for exchange in (200, 555, 999)
              for last in (0, 100, 9999)]
    got = _replaced(spark, security + phones)
    assert len(set(got)) == len(set(security + phones))
    for text in got[:len(set(security))]:
        area, group, serial = map(int, text.split("-"))
        assert 0 < area < 900 and area != 666 and group and serial
    assert all(re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", text) for text in got[len(security):])
    assert _replaced(spark, ["000-00-0000", "", None]) == ["000-00-0000", "", None]
    assert _replaced(spark, ["912-70-1234"])[0][0] == "9"


def test_empty_table_and_repeated_rows(spark):
    assert _replaced(spark, []) == []
    first, second = _replaced(spark, ["Mail ann@example.org"] * 2)
    assert first == second != "Mail ann@example.org" and first.endswith(".org")
