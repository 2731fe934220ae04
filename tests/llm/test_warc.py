import base64
import glob
import hashlib
import io
import random
import zipfile

import pytest

from tillstream.llm import warc

# Invented pages with copies, odd addresses and payloads that look like records.
PAGES = [(4, "http://a.example/x y\r\nz", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://b.example", "<p>é</p>"), (1, "u", "\r\n\r\nWARC/1.1\r\n"),
         (3, "u", None), (5, "u", ""), (6, "u", "x" * 100_000), (7, "u", "PK\x05\x06"), (None, "u", "no id"), (None, "u", "<p>é</p>"), (2, None, "<p>é</p>")]


@pytest.mark.parametrize("size", [1, 1 << 20])
def test_round_trip(spark, monkeypatch, size):
    monkeypatch.setattr(warc, "PACKAGE_BYTES", size)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min((i for i, _, h in PAGES if (h or "") == (html or "") and i is not None), default=None)
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if first == page_id else "revisit", None if first == page_id else first))
    assert sorted(map(tuple, warc.archive_report(pages).collect()), key=str) == sorted(expected, key=str)


def test_payloads_survive(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_packages(pages, f"{scratch_dir}/packages")
    out = {r.page_id: bytes(r.payload) for r in warc.read_packages(f"{scratch_dir}/packages", pages).collect() if r.record_type == "response"}
    assert out == {i: (h or "").encode() for i, _, h in PAGES if i not in (4, 9, 5) and (i or h == "no id")}


@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06 and more"])
def test_directory_of_other_writers(comment, monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):  # the lower one makes every entry ZIP64
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as z:
            z.comment = comment
            z.writestr("packed", "abc" * 99, zipfile.ZIP_DEFLATED)
            with z.open("é.txt", "w", force_zip64=True) as member:
                member.write(b"0123456789" * 5)
        members = warc.StoredMembers(file)
        assert [*members.places] == ["é.txt"]
        assert members.read("é.txt", 8, 4) == b"8901" and len(members.read("é.txt")) == 50


class _Counted(io.BytesIO):
    fetched = 0

    def read(self, size=-1):
        data = super().read(size)
        self.fetched += len(data)
        return data


def test_one_record_is_fetched_alone(spark, scratch_dir):
    rows = [(i, "u", base64.b64encode(random.Random(i).randbytes(30_000)).decode()) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_packages(pages, f"{scratch_dir}/packages")
    packages = []
    for path in glob.glob(f"{scratch_dir}/packages/part-*"):
        with open(path, "rb") as file:
            packages.append(_Counted(file.read()))
    (record,) = (r for package in packages for r in warc.read_records(package, {57}))
    assert warc.parse_record(record)[2].decode() == rows[57][2]
    ends = 22 + 0xFFFF + 20  # where the directory's end is looked for
    assert sum(len(x.getvalue()) for x in packages) > 2_000_000
    assert sum(x.fetched for x in packages) < ends * len(packages) + len(record) + 200 * len(rows)
    found = warc.read_packages(f"{scratch_dir}/packages", pages, {3, 4, 99, 100}).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in found} == {i: rows[i][2] for i in (3, 4, 99)}


def test_no_pages(spark):
    assert warc.archive_report(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
