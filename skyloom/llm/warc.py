"""Read WARC files (ISO 28500) and resolve their not-modified revisit records.

A crawler that receives "304 Not Modified" stores a revisit record without a payload. The payload comes from the latest
earlier complete response for the same URL, provided that their cache validators match.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    encode,
    exists,
    expr,
    get,
    inline_outer,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from skyloom.functions.basics import alias_columns
from skyloom.llm.rows import BATCH_BYTES
from skyloom.llm.task_files import resolve_filesystem
from skyloom.operators.groups import (
    broadcast_if_small,
    get_top_n_per_group,
    join_skewed_groups,
    with_running_totals,
)
from skyloom.workspace import materialize, materialize_as_parquet

# Headers that a 304 response sends to update a cached response (RFC 9110, section 15.4.5).
UPDATABLE_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Query parameters used only for visitor tracking.
TRACKING_PARAMETERS = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"
REVISITS_PER_TASK = 1_000

_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$")
_GZIP_MAGIC = b"\x1f\x8b"
_IS_REVISIT = "type = 'revisit' and profile like '%/server-not-modified%'"
_IS_COMPLETE_RESPONSE = "type = 'response' and http_status = 200 and not is_truncated and url is not null and date is not null"
_CAPTURE_KEYS = ["url", "original_date"]


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield records from an uncompressed WARC stream, skipping bytes between them. Raise on a truncated record."""
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        header = line
        while line.strip():
            header += (line := stream.readline())
        length = (
            int(length_match[1])
            if (length_match := _CONTENT_LENGTH_PATTERN.search(header))
            else 0
        )
        block = stream.read(length)
        if len(block) < length:
            raise EOFError(
                f"a WARC record ends after {len(block)} of its {length} bytes"
            )
        yield header + block


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, resolved_path = resolve_filesystem(path)
        with io.BufferedReader(
            filesystem.open_input_stream(resolved_path, compression=None)
        ) as file:
            records, buffered_bytes = [], 0
            for record in split_records(
                gzip.open(file) if file.peek().startswith(_GZIP_MAGIC) else file
            ):
                records.append(record)
                if (buffered_bytes := buffered_bytes + len(record)) > BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
            yield pa.record_batch({"record": pa.array(records, pa.binary())})


def read_records(files: DataFrame) -> DataFrame:
    """Read plain or gzipped WARC files into a binary ``record`` column, streaming each file within a task.

    ``files`` must have a ``path`` column, as returned by ``spark.read.format("binaryFile").load(folder)``.
    """
    return files.select("path").mapInArrow(_read_files, "record binary")


def canonical_url(url: Column) -> Column:
    """Normalize ``url``: lowercase scheme and host, sort parameters, and strip default port, tracking and fragment.

    Values that are not absolute URLs are only trimmed.
    """
    url, pattern = (
        btrim(url, lit("<> \t")),
        r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)",
    )
    scheme, host, path, query = (
        regexp_extract(url, pattern, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), r"^(http:.*):80$|^(https:.*):443$", "$1$2"
    )
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    base_url = concat(origin, when(path == "", "/").otherwise(path))
    normalized_url = concat_ws(
        "?", base_url, nullif(array_join(sort_array(query_params), "&"), lit(""))
    )
    return when(scheme != "", normalized_url).otherwise(url)


def _extract_header_field(header_col: str, field_name: str) -> Column:
    """Extract the first value of ``field_name`` from the header block in ``header_col``."""
    return get(
        regexp_extract_all(header_col, lit(rf"\n(?i){field_name}:[ \t]*+([^\r\n]*\S)")),
        0,
    )


def _project_without_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` while blocking predicate pushdown, which would re-evaluate the expressions for each filter."""
    return df.select(array(struct(*alias_columns(columns))).alias("row")).select(
        inline_outer("row")
    )


def _split_headers(records: DataFrame, header_col: str) -> DataFrame:
    """Move the headers before the first blank line from ``payload`` to ``header_col``, unfolding continuation lines."""
    raw_headers = substring_index(col("payload").cast("string"), "\r\n\r\n", 1).cast(
        "binary"
    )
    headers = regexp_replace(decode(header_col, "ISO-8859-1"), r"\r\n[ \t]+", " ")
    body = expr(f"substring(payload, length({header_col}) + 5)")
    return records.withColumn(header_col, raw_headers).withColumns(
        {header_col: headers, "payload": body}
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into its WARC fields, ``http_head`` and ``payload``.

    Missing or malformed fields are null; no records are dropped.
    """
    split_df = _split_headers(
        _split_headers(
            _project_without_pushdown(records, payload=col("record").cast("binary")),
            "head",
        ),
        "http_head",
    )
    target_uri = make_valid_utf8(
        encode(_extract_header_field("head", "WARC-Target-URI"), "ISO-8859-1").cast(
            "string"
        )
    )
    return _project_without_pushdown(
        split_df.withColumn("target", target_uri),
        record_id=_extract_header_field("head", "WARC-Record-ID"),
        type=lower(_extract_header_field("head", "WARC-Type")),
        profile=_extract_header_field("head", "WARC-Profile"),
        url=canonical_url(col("target")),
        date=_extract_header_field("head", "WARC-Date").try_cast("timestamp"),
        is_truncated=_extract_header_field("head", "WARC-Truncated").isNotNull(),
        http_status=regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1).try_cast(
            "int"
        ),
        http_head=col("http_head"),
        payload=col("payload"),
    )


def _match_responses_as_of(captures: DataFrame) -> DataFrame:
    """Return the ``revisits`` count and the date of the latest earlier response for each revisit ``url`` and ``date``.

    A running count of responses per URL serves as a version number, turning the as-of join into an equi-join. The count
    is computed over range partitions, so it scales to any number of captures per URL.
    """
    capture_counts = captures.groupBy("url", "date", "full").agg(
        count("*").alias("revisits")
    )
    versioned = with_running_totals(capture_counts, ["url"], ["date", "full"], ["full"])
    response_versions = versioned.filter("full = 1").selectExpr(
        "url", "full_through", "date as original_date"
    )
    matched = join_skewed_groups(
        versioned.filter("full = 0"), response_versions, ["url", "full_through"], "left"
    )
    return matched.select("url", "date", "revisits", "original_date")


def _revalidation_outcome() -> Column:
    """Classify a revisit by comparing its cache validators with the original's, per RFC 9111, section 4.3.4."""
    etag = _extract_header_field("http_head", "ETag")
    original_etag = _extract_header_field("original_head", "ETag")
    mtime = _extract_header_field("http_head", "Last-Modified")
    original_mtime = _extract_header_field("original_head", "Last-Modified")
    is_match = (
        when(
            etag.isNotNull(),
            (etag == original_etag) | (etag == concat(lit("W/"), original_etag)),
        )
        .when(mtime.isNotNull(), mtime == original_mtime)
        .when(original_etag.isNull() & original_mtime.isNull(), True)
    )
    outcome = (
        when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unverifiable")
    )
    return when(col("original_date").isNull(), "no_original").otherwise(outcome)


def _merge_headers() -> Column:
    """Merge ``updates`` into the original response's headers, replacing headers with the same name."""

    def header_name(line: Column) -> Column:
        return lower(substring_index(line, ":", 1))

    unchanged_headers = F.filter(
        split("original_head", "\r\n"),
        lambda line: ~exists(
            "updates", lambda update: header_name(update) == header_name(line)
        ),
    )
    return concat_ws("\r\n", unchanged_headers, "updates")


def resolve_revisits(
    records: DataFrame, revisits_per_task: int = REVISITS_PER_TASK
) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``parse_records``, including duplicates.

    Each revisit is matched to the latest strictly earlier complete 200 response for the same canonical URL, with ties
    broken by the highest record id. The ``outcome`` is ``resolved``, ``validator_mismatch``, ``unverifiable`` (no
    validator in common) or ``no_original`` (also used when the URL or date is missing). The merged ``http_head`` and
    the ``payload`` are populated only for resolved revisits.

    The records are scanned twice and payloads are shuffled once. Only hot keys, meaning originals with more than
    ``revisits_per_task`` revisits, go through a separate skew join that Spark can distribute across many tasks.
    """
    revisit_expr = "if(full = 0, struct(record_id, http_head), null) as revisit"
    candidates = records.filter(f"{_IS_REVISIT} or {_IS_COMPLETE_RESPONSE}")
    captures = materialize_as_parquet(
        candidates.selectExpr(
            "url", "date", "int(type = 'response') as full", revisit_expr
        )
    )
    matches = materialize(_match_responses_as_of(captures))
    revisits = join_skewed_groups(
        captures.filter("full = 0").select("url", "date", "revisit.*"),
        matches,
        ["url", "date"],
    )
    revisits = revisits.withColumn("capture", struct(*_CAPTURE_KEYS))

    responses = records.filter(_IS_COMPLETE_RESPONSE).selectExpr(
        "struct(url, date as original_date) as capture",
        "record_id as original_id",
        "http_head as original_head",
        "payload",
    )
    originals = get_top_n_per_group(
        responses, ["capture"], [desc("original_id"), "original_head", "payload"]
    )
    revisit_counts = matches.groupBy(struct(*_CAPTURE_KEYS).alias("capture")).agg(
        F.sum("revisits").alias("revisits")
    )
    hot_keys = materialize(
        revisit_counts.filter(col("revisits") > revisits_per_task).select("capture")
    )
    if n_hot_keys := hot_keys.count():
        hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
        skew_joined = join_skewed_groups(
            revisits.join(hot_keys, "capture"),
            originals.join(hot_keys, "capture"),
            ["capture"],
            "left",
        )
        joined = (
            revisits.join(hot_keys, "capture", "left_anti")
            .join(originals, "capture", "left")
            .unionByName(skew_joined)
        )
    else:
        joined = revisits.join(originals, "capture", "left")

    is_resolved = col("outcome") == "resolved"
    header_updates = regexp_extract_all(
        "http_head", lit(rf"(?i)\n((?:{'|'.join(UPDATABLE_HEADERS)}):[^\r\n]*)")
    )
    return joined.withColumns(
        {"outcome": _revalidation_outcome(), "updates": header_updates}
    ).select(
        "record_id",
        "url",
        "date",
        "outcome",
        "original_id",
        "original_date",
        when(is_resolved, _merge_headers()).alias("http_head"),
        when(is_resolved, col("payload")).alias("payload"),
    )
