"""Base spans against the plain regular expressions, and identifiers found by their context."""

from __future__ import annotations

import re

from conftest import data_root
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.personal_data import KINDS, base_spans, find_personal_data, identifiers

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [
        lambda m: True,
        lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)),
        lambda m: 10 <= len(digits(m)) <= 15,
    ]
    return sorted(
        (m.start(), k, m.end())
        for k, (pattern, good) in enumerate(zip((EMAIL, IP, CARD, PHONE), checks))
        for m in re.finditer(pattern, text)
        if good(m)
    )


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a.@@%-+ 0125(é\n", max_size=40))
def test_base_spans_equal_the_plain_patterns(text):
    assert base_spans(text) == plain(text)


def test_whole_tables(spark):
    docs = spark.read.parquet(f"{data_root()}/odd/documents.parquet").select("doc_id", "text")
    # Made-up numbers and addresses; the card number is a published test number.
    odd = [
        (-1, "x@y.example@z.example 4111 1111 1111 1111 0001.2.3.4"),
        (-2, "a" * 300_000 + "1" * 300_000),
        (None, None),
        (-3, ""),
    ]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    listed = lambda text: ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in plain(text or ""))
    got = sorted(((r["doc_id"], r["base"]) for r in find_personal_data(docs).collect()), key=repr)
    assert got == sorted(((i, "" if i == -2 else listed(t)) for i, t in docs.collect()), key=repr)
    assert find_personal_data(docs.limit(0)).collect() == []


def test_spans_are_counted_by_kind(spark):
    # Made-up addresses and numbers; the card number is a published test number.
    texts = ["a@b.example 1.2.3.4 x@y.example", "1.2.3.4", "+1 555 010 1234, a@b.example 4111 1111 1111 1111", None]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    counts = found.orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone").collect()
    assert list(map(tuple, counts)) == [(2, 1, 0, 0), (0, 1, 0, 0), (1, 0, 1, 1), (0, 0, 0, 0)]


def test_contexts_find_unseen_identifiers(spark):
    # Made-up sentences: a context that mostly precedes phone numbers, and one that precedes order sizes.
    rows = [(i, f"Please call me at +1 555 010 {1000 + i} soon", None) for i in range(20)]
    rows += [(100, "Then call me at 5550107777 soon", "x"), (101, "They sold about 5550107 pieces", "x")]
    rows += [(200 + i, f"They sold about {9000000 + i} pieces", "x") for i in range(5)]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    assert found[100] == "id:16:26"
    assert found[101] == "" and found[0] == "phone:18:33"


def test_contexts_find_identifiers_of_any_form(spark):
    # Made-up sentences and numbers; 5 is an ordinary number that stands behind many words.
    unseen = ["123-45-6789", "555-010-1234", "AB123456", "(555) 010 1234", "12/34.5"]
    rows = [(i, f"Please call me at +1 555 010 {1000 + i} soon") for i in range(40)]
    rows += [(100 + i, f"Then call me at {n}, soon") for i, n in enumerate(unseen)]
    rows += [(200, "Then call me at 5 or so"), *((201 + i, f"They sold {'abcdefghijklmnopqrst'[i]} 5 times") for i in range(20))]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[100 + i] for i in range(len(unseen))] == [f"id:16:{16 + len(n)}" for n in unseen]
    assert {found[i] for i in range(200, 221)} == {""}


def test_identifiers_reach_from_word_to_word():
    text = "(see 55) at (555) 010-1234) tel.5550107 [AB]-34/5. a_b12"  # made-up numbers
    assert [text[a:b] for a, b in identifiers(text, 0, len(text))] == [
        "55", "(555) 010-1234", "tel.5550107", "5550107", "[AB]-34/5", "34/5", "b12", "12",
    ]
