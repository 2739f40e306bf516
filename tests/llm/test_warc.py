import gzip
import hashlib
import zlib

from menucast.llm.warc import archive_pages, archive_records, parse_archive, read_archives, write_archives
from rows import by_id

PAGES = "page_id long, url string, html string, digest string, bytes int"


def test_round_trip_with_revisits(spark):
    large, tricky = "é" * 600, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    html = {1: large, 2: "small", 3: large, 4: "small", 5: None, 6: tricky, 7: large, 8: "x" * 999, 9: "x" * 999, 10: tricky, 11: ""}
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y" if i % 2 else None, h, "clash", 1) for i, h in html.items()], PAGES)
    found = by_id(archive_pages(pages), "page_id")
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 7, 3: 7, 6: 10}
    for i, h in html.items():
        payload = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].intact) == (len(payload), hashlib.sha1(payload).hexdigest(), True)


def test_archives_hold_each_payload_once(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a", "p" * 2000, "", 0) for i in range(50)], PAGES)
    write_archives(pages, f"file://{tmp_path}/warc", records_per_file=20)
    files = list((tmp_path / "warc").glob("part-*"))
    records = [r for f in files for r in parse_archive(f.read_bytes())]
    assert sum(r["bytes"] == 2000 for r in records) == 1 and len(records) == 50
    assert all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1\r\n") for f in files)
    assert read_archives(spark, f"file://{tmp_path}/warc").where("refers_to = 49").count() == 49


def test_no_pages(spark):
    assert archive_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_one_id_with_two_payloads(spark):
    """Made-up pages: the id that both revisits refer to was delivered with either payload."""
    a, b = "a" * 1500, "b" * 1600
    rows = [(9, "u", a), (9, "u", b), (1, "u", a), (2, "u", b)]
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found if r.page_id < 9) == [(1, 1500, "revisit", 9), (2, 1600, "revisit", 9)]
    assert len(found) == 4 and all(r.intact for r in found)


def test_each_record_is_compressed_by_itself(spark, tmp_path):
    html = {1: "é" * 700, 2: None, 3: "y" * (1 << 24), 4: "\0", 5: "z"}
    pages = spark.createDataFrame([(i, "http://a", h, "", 0) for i, h in html.items()], PAGES)
    write_archives(pages.coalesce(1), f"file://{tmp_path}/warc")
    [file] = (tmp_path / "warc").glob("part-*")
    data, records = file.read_bytes(), []
    while data:
        member = zlib.decompressobj(31)
        records.append(member.decompress(data))
        data = member.unused_data
    assert [r.count(b"WARC-Record-ID") for r in records] == [1, 1, 1, 0, 1, 1]  # an empty member follows the long page
    assert {r["page_id"]: r["bytes"] for r in parse_archive(file.read_bytes())} == {i: len((h or "").encode()) for i, h in html.items()}


def test_pages_are_not_shuffled(spark, tmp_path):
    spark.createDataFrame([(i, "http://a", f"{i % 90}" * 2000, "", 0) for i in range(100)], PAGES).write.parquet(f"file://{tmp_path}/pages")
    records = archive_records(spark.read.parquet(f"file://{tmp_path}/pages"))
    assert records.count() == 100
    assert "hashpartitioning" not in records._jdf.queryExecution().executedPlan().toString()
