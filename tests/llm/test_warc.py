"""Archives are read back as they were written."""

import base64
import hashlib

import pytest

from mapweave.llm.warc import archived_pages, CAPTURED, RECORDS, assemble_captures, read_records, write_archive

CAPTURES = "capture_id long, url string, payload string"
DATE = "2025-01-01T00:00:00Z"


def test_round_trip(spark, scratch_dir):
    payloads = {1: "<p>one</p>", 2: "<p>one</p>", 3: None, 4: "", 5: "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb", 6: "é\U0001f600\n", 7: "<p>one</p>",
                8: "long " * 200_000}
    rows = [(i, None if i == 6 else f"https://a.example/{i} x", text) for i, text in payloads.items()]
    write_archive(spark.createDataFrame(rows, CAPTURES), f"{scratch_dir}/archive", DATE)
    found = {}
    for row in assemble_captures(read_records(spark, f"{scratch_dir}/archive")).collect():
        found[int(dict(row["metadata"])[CAPTURED])] = row
    assert set(found) == set(payloads)
    stored = {row["record_id"]: i for i, row in found.items() if row["record_type"] == "response"}
    for i, text in payloads.items():
        data, row = (text or "").encode(), found[i]
        newest = max(j for j, other in payloads.items() if (other or "") == (text or ""))
        assert row["record_type"] == ("response" if newest == i else "revisit")
        assert stored.get(row["refers_to"]) == (None if newest == i else newest)
        assert row["response"]["payload_bytes"] == len(data)
        assert row["response"]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["response"]["payload"] == (data if newest == i else None)
        assert row["request"]["http_head"].startswith("GET /")


def test_records_join_whichever_names_the_other(spark):
    def record(name, kind, concurrent=None, fields=None):
        return name, kind, None, DATE, concurrent, None, None, 0, None, None, fields

    rows = [record("a", "response", "m"), record("m", "metadata", None, {"k": "1"}), record("q", "request", "a"), record("b", "response"),
            record("n", "metadata", "b", {"k": "2"}), record("o", "metadata", "b", {"l": "3"}), record("lost", "request", None)]
    found = {row["record_id"]: row for row in assemble_captures(spark.createDataFrame(rows, RECORDS)).collect()}
    assert set(found) == {"a", "b"}
    assert dict(found["a"]["metadata"]) == {"k": "1"} and found["a"]["request"]["record_id"] == "q"
    assert dict(found["b"]["metadata"]) == {"k": "2", "l": "3"} and found["b"]["request"] is None


def test_empty_table_and_rows_without_id(spark, scratch_dir):
    write_archive(spark.createDataFrame([], CAPTURES), f"{scratch_dir}/none", DATE)
    assert assemble_captures(read_records(spark, f"{scratch_dir}/none")).collect() == []
    with pytest.raises(Exception, match="capture_id"):
        write_archive(spark.createDataFrame([(None, "u", "p")], CAPTURES), f"{scratch_dir}/bad", DATE)


def test_revisits_name_the_newest_page(spark, tmp_path):
    pages = {1: "a", 2: "a", 3: None, 4: "", 5: "é"}
    spark.createDataFrame([(i, "https://a.example", html) for i, html in pages.items()], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    found = {row["page_id"]: (row["payload_bytes"], row["record_type"], row["refers_to"]) for row in archived_pages(spark, str(tmp_path)).collect()}
    assert found == {1: (1, "revisit", 2), 2: (1, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (2, "response", None)}
