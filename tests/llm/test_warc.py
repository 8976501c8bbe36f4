import gzip
import io

import pytest

from millstream.llm import warc

PAGE = "page_id long, url string, html string, payload string"


def round_trip(spark, rows, **options):
    pages = warc.with_revisits(spark.createDataFrame([(*r, "x") for r in rows], PAGE), **options)
    return warc.read_archives(warc.normalise_archives(warc.write_archives(pages))).collect()


def test_pages_come_back_with_one_response_for_equal_payloads(spark):
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://a b/\n", "é\r\n\r\nWARC/1.1\r\n"), (4, "u", None), (5, "v", ""), (6, "w", "z" * 3_000_000)]
    found = {r.record_id: r for r in round_trip(spark, rows)}
    kinds = {i: (found[f"urn:page:{i}"].record_type, found[f"urn:page:{i}"].refers_to) for i in range(1, 7)}
    assert kinds == {
        1: ("revisit", "urn:page:2"), 2: ("response", None), 3: ("response", None),
        4: ("revisit", "urn:page:5"), 5: ("response", None), 6: ("response", None),
    }
    for i, _, html in rows:
        payload, r = (html or "").encode(), found[f"urn:page:{i}"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    assert (found["urn:page:2"].url, found["urn:page:3"].url) == (None, "http://a%20b/%0A")


def test_small_payloads_repeated_rows_and_missing_ids(spark):
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "u", "same"), (None, "u", "same")]
    assert sorted((r.record_id, r.record_type) for r in round_trip(spark, rows)) == [
        ("urn:page:", "response"), ("urn:page:1", "revisit"), ("urn:page:2", "response"), ("urn:page:2", "response")]
    assert {r.record_type for r in round_trip(spark, rows, least_bytes=5)} == {"response"}
    assert round_trip(spark, []) == []


@pytest.mark.parametrize("joined", [True, False])
def test_each_record_becomes_a_member(joined):
    records = [warc.page_record(i, "u", b"x" * i * 700_000, None, "2024-01-01T00:00:00Z") for i in range(4)]
    source = gzip.compress(b"".join(records)) if joined else b"".join(map(gzip.compress, records))
    target = io.BytesIO()
    entries = list(warc.split_members(io.BytesIO(source), target))
    data = target.getvalue()
    assert [gzip.decompress(data[o : o + n]) for o, n, _, _ in entries] == records
    assert sum(n for _, n, _, _ in entries) == len(data)


def test_a_cut_archive_is_an_error():
    record = warc.page_record(1, "u", b"x" * 1000, None, "2024-01-01T00:00:00Z")
    with pytest.raises(EOFError):
        list(warc.split_members(io.BytesIO(gzip.compress(record[:-500])), io.BytesIO()))
