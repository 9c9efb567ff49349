"""WARC archives: an exact round trip, the same files on each run, and files that other readers understand."""

import gzip
import hashlib
import json

from pyspark.sql import functions as F

from tempora.llm import warc


def pages():
    """Made up for the test: copies, short and odd payloads, odd addresses."""
    rows = [(i, f"http://x.example/{i % 7}", "<p>" + "é" * (i % 40) * 10 + "</p>") for i in range(300)]
    rows += [(-5, None, None), (None, "a\r\nb: c", "null id " * 20), (400, "ü?q=1", "\r\n\r\n" * 50), (401, "", ""), (401, "again", "x" * 150), (401, "again", "x" * 150), (7, "x", "x" * 150)]
    return rows


def expected(rows):
    firsts, found = {}, []
    for page_id, _, html in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (html or "").encode()
        original = firsts.get(data)
        if original is None and len(data) >= 100:
            firsts[data] = (page_id,)
        found.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if original else "response", original[0] if original else None))
    return sorted(found, key=str)


def test_round_trip_and_same_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 8_000)
    docs = spark.createDataFrame(pages(), "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    for name, table in (("a", docs), ("b", docs.orderBy(F.rand(1)).repartition(3))):
        warc.write_archives(table, f"file://{tmp_path}/{name}", file_bytes=3_000)
    found = warc.read_archives(spark, f"file://{tmp_path}/a").collect()
    to_int = lambda x: None if x is None else int(x)
    assert sorted(((to_int(r["id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], to_int(r["refers_to"])) for r in found), key=str) == expected(pages())
    payloads = {hashlib.sha256(r["payload"]).hexdigest() for r in found if r["record_type"] == "response"}
    assert payloads == {hashlib.sha256((html or "").encode()).hexdigest() for _, _, html in pages()}

    listed = [json.loads(x) for x in (tmp_path / "a" / warc.MANIFEST).read_text().splitlines()]
    assert len(listed) > 5 and sum(x["records"] for x in listed) == len(pages())
    assert (tmp_path / "a" / warc.MANIFEST).read_text() == (tmp_path / "b" / warc.MANIFEST).read_text()
    for x in listed:
        data = (tmp_path / "a" / x["name"]).read_bytes()
        assert hashlib.sha256(data).hexdigest() == x["sha256"]
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(docs, f"file://{tmp_path}/none")
    assert warc.read_archives(spark, f"file://{tmp_path}/none").isEmpty()
