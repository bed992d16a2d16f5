"""All WARC records in these tests, including the malformed ones, are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.sql.functions import col, lit

from skyloom.llm.warc import (
    canonical_url,
    parse_records,
    read_records,
    resolve_revisits,
    split_records,
)
from tests.llm.conftest import sort_rows

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_id, warc_type, url, seconds, status, headers, payload=b"", fields=()):
    block = "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + payload
    date = (
        "soon"
        if seconds is None
        else f"2024-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z"
    )
    warc_headers = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *warc_headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def response(
    record_id, url, seconds, *headers, payload=b"body", status="200 OK", fields=()
):
    return record(record_id, "response", url, seconds, status, headers, payload, fields)


def revisit(record_id, url, seconds, *headers):
    return record(
        record_id,
        "revisit",
        url,
        seconds,
        "304 Not Modified",
        headers,
        fields=[NOT_MODIFIED],
    )


@pytest.fixture
def resolve(frame):
    def parse_and_resolve(records, **options):
        parsed_df = parse_records(
            frame(
                [(raw,) for raw in records],
                "record binary, payload string, head string",
            )
        )
        return resolve_revisits(
            parsed_df.withColumn("capture", lit(1)), **options
        ).collect()

    return parse_and_resolve


def test_canonicalizes_urls(frame):
    cases = [
        (
            "<HTTP://User@Site.Example:80?b=2&utm_source=x&a=1#top>",
            "http://site.example/?a=1&b=2",
        ),
        ("https://site.example:443/Path?gclid=1", "https://site.example/Path"),
        ("https://site.example:80/a b?q=why?", "https://site.example:80/a b?q=why?"),
        (" no url ", "no url"),
        (None, None),
    ]
    assert sort_rows(
        frame(cases, "url string").select("url", canonical_url(col("url")))
    ) == sort_rows(cases)


@pytest.mark.parametrize("revisits_per_task", [1000, 3])
def test_resolves_each_revisit_to_latest_prior_response(resolve, revisits_per_task):
    rng = random.Random(0)
    visits = [
        (
            f"{n:03}",
            f"http://site.example/{rng.choice('aaaaabcdeü')}",
            rng.randrange(90),
        )
        for n in range(400)
    ]
    responses = visits[:80]
    revisits = visits[80:] + visits[-5:]
    records = [
        response(*visit, payload=visit[0].encode()) for visit in responses * 2
    ] + [revisit(*visit) for visit in revisits]

    def build_expected_row(record_id, url, seconds):
        _, original_id = max(
            (
                (ts, response_id)
                for response_id, response_url, ts in responses
                if response_url == url and ts < seconds
            ),
            default=(0, None),
        )
        return record_id, original_id, original_id and original_id.encode()

    results = resolve(records, revisits_per_task=revisits_per_task)
    actual = [(row.record_id, row.original_id, row.payload) for row in results]
    assert sort_rows(actual) == sort_rows(
        build_expected_row(*visit) for visit in revisits
    )


def test_etag_and_last_modified_determine_outcome(resolve):
    cases = [
        (
            ['ETag: "1"', "Last-Modified: A"],
            ['etag: "1"', "Last-Modified: B"],
            "resolved",
        ),
        (
            ['ETag: "1"', "Last-Modified: A"],
            ['ETag: "2"', "Last-Modified: A"],
            "validator_mismatch",
        ),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', "Last-Modified: A"], ["Last-Modified: A"], "resolved"),
        (["Last-Modified: A"], ["Last-Modified: B"], "validator_mismatch"),
        (["Last-Modified: A"], ['ETag: "1"'], "unverifiable"),
        (['ETag: "1"'], [], "unverifiable"),
        ([], [], "resolved"),
    ]
    records = [
        response("full", f"urn:{i}", 1, *case[0]) for i, case in enumerate(cases)
    ]
    records += [revisit(i, f"urn:{i}", 2, *case[1]) for i, case in enumerate(cases)]
    results = sorted(resolve(records))
    assert [row.outcome for row in results] == [case[2] for case in cases]
    assert all(
        (row.payload is not None) == (row.outcome == "resolved") for row in results
    )


def test_uses_only_complete_responses_and_merges_only_allowed_headers(resolve):
    url = "http://site.example/"
    payload = b"\xff\x00\r\n\r\nETag: no\r\n" * 50_000
    original_headers = [
        "Content-Type: text/html;",
        " charset=x",
        "Vary: a",
        "Vary: b",
        "Set-Cookie: old",
        "Expires: then",
    ]
    records = [
        response("whole", url, 1, *original_headers, payload=payload),
        response("partial", url, 2, status="206 Partial Content"),
        response("cut", url, 3, fields=["WARC-Truncated: length"]),
        response("undated", url, None),
        record(
            "same digest",
            "revisit",
            url,
            4,
            "200 OK",
            [],
            fields=["WARC-Profile: identical-payload-digest"],
        ),
        revisit(
            "a",
            url + "#part",
            5,
            "vary: c",
            "Set-Cookie: new",
            "Content-Type: none",
            "Date: now",
        ),
        revisit("b", url, None),
        revisit("c", "", 5),
        *[None, b"", b"\xfe junk"],
    ]
    merged, *unresolved = sorted(resolve(records))
    assert (merged.original_id, merged.payload) == ("whole", payload)
    preserved_lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=x",
        "Set-Cookie: old",
        "Expires: then",
    ]
    assert merged.http_head.split("\r\n") == [*preserved_lines, "vary: c", "Date: now"]
    assert [(row.record_id, row.outcome) for row in unresolved] == [
        ("b", "no_original"),
        ("c", "no_original"),
    ]


def test_handles_empty_input(resolve):
    assert resolve([]) == []


def test_reads_records_from_uncompressed_and_gzipped_files(spark, tmp_path):
    records = [
        response(i, "urn:x", 1, payload=b"\r\n\r\nWARC/1.1\r\n" * 9000 * i)
        for i in range(12)
    ]
    (tmp_path / "plain one.warc").write_bytes(
        b"".join(raw + b"\r\n\r\n" for raw in records[:6])
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(raw + b"\r\n\r\n") for raw in records[6:])
    )
    records_df = read_records(spark.read.format("binaryFile").load(str(tmp_path)))
    assert sorted(row.record for row in records_df.collect()) == sorted(records)
    with pytest.raises(EOFError):
        list(split_records(io.BytesIO(records[1][:-1])))
