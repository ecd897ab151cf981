"""Archives come back whole, and damaged ones as far as their records are intact."""

import gzip

import pytest

from anais.llm import warc
from anais.llm.queries import archived_pages, without_gaps
from anais.llm.warc import read_archives, salvage, write_archives

# Made-up pages: equal payloads, empty ones, and a payload that looks like a record.
PAGES = [(5, "http://a/", "<p>same"), (3, "http://b/", "<p>same"), (9, None, None), (7, "x\r\ny", ""), (None, "n", "né")]
PAGES += [(11, "http://c/", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 3), (12, "http://d/", "long " * 90_000)]


def test_round_trip_with_revisits(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(pages.repartition(2), f"{scratch}/all")
    rows = {r["record_id"]: r for r in read_archives(spark, f"{scratch}/all").collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        row = rows[f"<urn:page:{'' if page is None else page}>"]
        assert row["payload_bytes"] == len((html or "").encode())
        first = {5: 3, 9: 7}.get(page)
        assert (row["type"], row["refers_to"]) == (("revisit", f"<urn:page:{first}>") if first else ("response", None))
        assert first or bytes(row["payload"]).decode() == (html or "")
    write_archives(pages, f"{scratch}/large", min_revisit_bytes=100)
    assert {r["type"] for r in read_archives(spark, f"{scratch}/large").collect()} == {"response"}


def test_addresses_that_name_the_format(spark, scratch):
    urls = ["http://a/WARC/1.1", "http://a/WARC/1.0/spec?x=WARC/1.1", "WARC/1.1", "http://a/\r\nWARC/1.1\r\n", "http://a/"]
    pages = spark.createDataFrame([(k, u, f"<p>{k}") for k, u in enumerate(urls)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    assert {r["page_id"] for r in archived_pages(spark, scratch).collect()} == set(range(len(urls)))
    write_archives(pages, f"{scratch}/archives")
    assert {r["uri"] for r in read_archives(spark, f"{scratch}/archives").collect()} == {u.replace("\r\n", "") for u in urls}


def test_gaps_in_whole_archives_fail(spark, scratch):
    # Deliberately corrupted: noise before the second record.
    with open(f"{scratch}/damaged", "wb") as out:
        out.write(record(1, b"one") + b"noise" + record(2, b"two"))
    records = read_archives(spark, f"{scratch}/damaged")
    assert records.count() == 3
    with pytest.raises(Exception, match="unreadable bytes from"):
        without_gaps(records).count()


def test_cut_headers_do_not_swallow_the_next_record():
    # Deliberately corrupted: the first record is cut at every place of its header.
    one, two = record(1, b"one"), record(2, b"two")
    for cut in range(1, one.index(b"\r\n\r\n") + 4):
        found = list(salvage(one[:cut] + two))
        assert [(r["type"], r["start"]) for r in found] == [("gap", 0), ("resource", cut)]
        assert found[1]["record_id"] == "<2>"


def test_damaged_version_line_before_an_address_that_names_the_format():
    # Deliberately corrupted: the record's first letter is wrong.
    whole = record(1, b"one").replace(b"Content-Length", b"WARC-Target-URI: http://a/WARC/1.1\r\nContent-Length")
    assert [r["type"] for r in salvage(b"X" + whole[1:] + whole)] == ["gap", "resource"]


def record(k, payload):
    return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        k, len(payload), payload,
    )


def test_salvage_logs_gaps_and_goes_on():
    # Deliberately corrupted: a cut record, noise, a member with a flipped byte, and a cut end.
    one, two, three = record(1, b"one"), record(2, b"two" * 50), record(3, b"three")
    broken = bytearray(gzip.compress(two))
    broken[30] ^= 255
    data = one + two[:60] + gzip.compress(three) + bytes(broken) + b"noise" + three + gzip.compress(one) + two[:-6]
    found = list(salvage(data))
    assert [r.get("record_id", r["type"]) for r in found] == ["<1>", "gap", "<3>", "gap", "<3>", "<1>", "gap"]
    assert [r["start"] for r in found[1:]] == [r["stop"] for r in found[:-1]] and found[-1]["stop"] == len(data)
    assert list(salvage(b"")) == []


def test_every_record_of_a_member_is_read():
    # Deliberately corrupted: noise between the second and third record of the last member.
    one, two, three = record(1, b"one"), record(2, b"two"), record(3, b"three")
    data = gzip.compress(one + two) + gzip.compress(one + two + b"noise" + three)
    assert [r.get("record_id", r["type"]) for r in salvage(data)] == ["<1>", "<2>", "<1>", "<2>", "gap", "<3>"]


def test_large_pages_share_fewer_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 400)
    monkeypatch.setattr(warc, "PAGE_BYTES", [40, 200, 1 << 31])
    pages = spark.createDataFrame([(k, "u", str(k % 10) * (5 if k % 2 else 150) + str(k)) for k in range(40)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/sized")
    found = read_archives(spark, f"{scratch}/sized")
    assert found.select("record_id").distinct().count() == found.count() == 40
    assert sorted(r["count"] for r in found.groupBy("file").count().collect()) == [2] * 10 + [10] * 2
