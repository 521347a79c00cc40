import hashlib
import io
import zipfile

import pytest

from spillway.llm import archives
from spillway.session import run_dir

SCHEMA = "page_id long, url string, html string, digest int"


def test_pages_survive_the_round_trip(spark):
    long = "é<p>" * 400
    rows = [(1, "http://a.example/x?q=1 2", long, 0), (2, None, long, 0), (3, "http://b.example/ü%20\r\nX: y", long + "z", 0),
            (4, "", None, 0), (5, "u", "", 0), (6, "v", "same", 0), (7, "v", "same", 0), (8, "w", "\r\n\r\n", 0), (9, "w", long, 0)]
    listed = archives.write_archives(spark, spark.createDataFrame(rows, SCHEMA), run_dir(spark, "archive_test"))
    assert sum(r.records for r in listed.collect()) == len(rows)
    read = {r.page_id: r for r in archives.read_archives(listed, keep_payload=True).collect()}
    assert len(read) == len(rows)
    for page_id, url, html, _ in rows:
        payload, r = (html or "").encode(), read[page_id]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if page_id in (1, 2) else ("response", None))
        assert r.payload == (None if page_id in (1, 2) else payload)


def test_no_pages(spark):
    listed = archives.write_archives(spark, spark.createDataFrame([], SCHEMA), run_dir(spark, "archive_test"))
    assert archives.read_archives(listed).count() == 0



@pytest.mark.parametrize("comment", [b"", b"a comment PK"])
def test_members_of_other_zip_files_are_found(comment, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)  # so that small files get ZIP64 records
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as file:
        file.writestr("a.txt", b"x" * 100)
        file.writestr("dir/ü.txt", b"hello")
        file.comment = comment
    members = archives.zip_members(buffer, len(buffer.getvalue()))
    for name, content in (("a.txt", b"x" * 100), ("dir/ü.txt", b"hello")):
        start, length = members[name]
        assert buffer.getvalue()[start:start + length] == content


def test_compressed_members_and_other_files_are_refused():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as file:
        file.writestr("a.txt", b"x" * 100)
    with pytest.raises(ValueError, match="a.txt is compressed"):
        archives.zip_members(buffer, len(buffer.getvalue()))
    with pytest.raises(ValueError, match="no end record"):
        archives.zip_members(io.BytesIO(b"plain"), 5)
