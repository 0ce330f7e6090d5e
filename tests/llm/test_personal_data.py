"""Personal data by form against plain patterns, and by context on made-up texts."""

from __future__ import annotations

import random
import re
import time

import pytest

from casewise.llm import personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def expected(text: str) -> list[tuple[int, int, int]]:
    out = []
    for k, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_finds_by_form_equal_the_plain_patterns():
    # addresses and numbers are made up for the test
    pieces = ["a.b+c@mail.example.org", "x@y", "@", "a@b.c@d.e", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "0010.2.3.4",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "+49 (30) 1234-5678", "+1 2", "+", " ", ", ", "7", "-", ".", "ä", "@x.y"]
    rng = random.Random(7)
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert personal_data.spans_by_form(text) == expected(text), text


def made_up_texts() -> list[tuple[int | None, str | None]]:
    # people and numbers are made up for the test
    rows: list[tuple[int | None, str | None]] = [(i, f"Hello. Please call me at +49 30 55{i:05d} after five.") for i in range(40)]
    rows += [(100, "Ask first, then call me at 030/5512345 if you must."), (101, "The year was 2024-05-06, as of build 10012345."),
             (102, None), (103, ""), (None, "write to joe@example.org"), (None, "write to joe@example.org")]
    return rows


def test_context_finds_numbers_of_unknown_form(spark):
    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string")
    assert {r.pattern: r.kind for r in personal_data.learn_patterns(docs).collect()} == {"me at": personal_data.KINDS.index("phone")}
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    new = found[100].personal_data
    assert [(x.kind, found[100].text[x.start : x.end], x.by_form) for x in new] == [("phone", "030/5512345", False)]
    assert found[101].personal_data == found[102].personal_data == found[103].personal_data == []


def test_redaction_puts_the_kind_in_its_place(spark):
    docs = spark.createDataFrame([(*r, "kept") for r in made_up_texts()], "doc_id long, text string, doc string")
    rows = personal_data.redact(docs).collect()
    assert len(rows) == docs.count() and {r.doc for r in rows} == {"kept"}
    texts = {r.doc_id: r.text for r in rows}
    assert texts[3] == "Hello. Please call me at [PHONE] after five."
    assert texts[100] == "Ask first, then call me at [PHONE] if you must."
    assert texts[101] == "The year was 2024-05-06, as of build 10012345."
    assert texts[None] == "write to [EMAIL]" and texts[102] is None and texts[103] == ""


@pytest.mark.parametrize("shared", [personal_data.SHARED_PATTERNS, 1])
def test_a_sure_pattern_counts_in_a_corpus_of_any_size(spark, monkeypatch, shared):
    monkeypatch.setattr(personal_data, "SHARED_PATTERNS", shared)
    # addresses and numbers are made up for the test; one pattern has nearly all of them
    docs = spark.range(70_000).selectExpr("id doc_id", "concat('mail goes to u', id, '@example.org') text").unionByName(
        spark.createDataFrame([*made_up_texts()[:6], (-1, "Just call me at 030/5512345 now."), (-1, "Just call me at 030/5512345 now."),
                               (-2, "all mail goes to box-12345, or call me at 030/5512345")], "doc_id long, text string"))
    found = personal_data.find_personal_data(docs).where("doc_id < 0").collect()
    assert sorted((r.doc_id, [(x.kind, r.text[x.start : x.end]) for x in r.personal_data]) for r in found) == [
        (-2, [("email", "box-12345"), ("phone", "030/5512345")]), *[(-1, [("phone", "030/5512345")])] * 2]
    redacted = personal_data.redact(docs).where("doc_id = -1").collect()
    assert [r.text for r in redacted] == ["Just call me at [PHONE] now."] * 2


#: A made-up number with many signs before its first digit and after it.
LONG = "ext" * 50 + "-5512" + "/3456" * 50


def test_long_runs_take_time_in_proportion():
    # runs are made up for the test
    runs = ["7" * 400_000, "7." * 200_000, "1x" * 200_000, "a" * 400_000, "7 " * 200_000 + "a", "0" * 400_000 + "1.2.3.4", "+1" + "(" * 400_000]
    start = time.monotonic()
    for text in runs:
        known = personal_data.spans_by_form(text)
        list(personal_data._other_identifiers(text, known))
        assert known == [(0, 1, len(text))] or not text.endswith("1.2.3.4")
    assert time.monotonic() - start < 20


def test_context_finds_are_whole(spark):
    # people, addresses and numbers are made up for the test
    rows = [(i, f"Please call me at +49 30 55{i:05d} after five. Or write to joe{i}@example.org today.") for i in range(40)]
    wanted = {
        "call me at 030 5512 3456 now": ["030 5512 3456"], "call me at 5512 3456. 2024 was good": ["5512 3456"],
        "call me at (030) 5512-3456, then 2 more": ["(030) 5512-3456"], "call me at 4111 1111 1111 1112": ["4111 1111 1111 1112"],
        "call me at 55123456 2nd floor": ["55123456"], "call me at 5512 3456 +49 30 1234567": ["5512 3456", "+49 30 1234567"],
        "write to joe.miller, please": ["joe.miller"], "write to joe@localhost.": ["joe@localhost"], "write to them": [],
        f"call me at {LONG}.": [LONG], "call me at joe.miller": [], "write to e.g. them": []}
    docs = spark.createDataFrame(rows + [(100 + i, t) for i, t in enumerate(wanted)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs).where("doc_id >= 100").collect()
    assert {r.text: [r.text[x.start : x.end] for x in r.personal_data] for r in found} == wanted
