"""Pages written to archives and read back."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pytest

from casewise.llm import web_archive


def test_pages_come_back_whole(spark, tmp_path):
    large = "ä<p>" * 400
    rows = [(1, "http://a.org/", large), (2, "http://a.org/ü x\n", large), (9, None, large), (None, "http://n.org", large), (3, "u", "small"),
            (4, "u", "small"), (5, "u", None), (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 3), (8, "u", "x" * 3_000_000), (1, "http://a.org/", large)]
    packages = web_archive.write_archives(
        spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = web_archive.read_archives(packages).collect()
    got = sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                   None if r.payload is None else bytes(r.payload)) for r in found), key=str)
    want = []
    for key, _, html in rows:
        payload = (html or "").encode()
        copy = html == large and key != 9
        want.append((key, "revisit" if copy else "response", 9 if copy else None, len(payload),
                     hashlib.sha1(payload).hexdigest(), None if copy else payload))
    assert got == sorted(want, key=str)


def test_packages_are_closed_at_their_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "PACKAGE_BYTES", 1)
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(5)], "page_id long, url string, html string")
    packages = web_archive.write_archives(pages, str(tmp_path / "archive"))
    assert web_archive.read_archives(packages).count() == 5
    assert packages.agg({"records": "sum"}).first()[0] == 5


def test_members_are_found_with_64_bit_fields(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as made:
        made.writestr("a/first", b"x" * 50)
        made.writestr("ü", b"second member")
        made.writestr("packed", b"y" * 100, zipfile.ZIP_DEFLATED)
        made.comment = b"a comment"
    members = web_archive.zip_members(file, len(file.getvalue()))
    assert {n: file.getvalue()[m.start : m.start + m.size] for n, m in members.items()} == {"a/first": b"x" * 50, "ü": b"second member"}
    with pytest.raises(ValueError, match="not a ZIP"):
        web_archive.zip_members(io.BytesIO(b"text"), 4)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path / "archive"))).count() == 0
