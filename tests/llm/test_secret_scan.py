import base64
import bz2
import gzip
import lzma
import zlib
from urllib.parse import quote

import zstandard

from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, create_documents_df
from tests.support.comparing import assert_matches_sql, collect_sorted
from tillmap.llm import queries
from tillmap.llm.secret_scan import scan_secrets

# All credentials in this file are fake test values.
KEY = "AKIA" + "EXAMPLE0" * 2
ASSIGNMENT = 'Api_Key": "not-a-real-key'
HEX = "0123456789abcdef" * 2

ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "html": lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    "base64": base64.b64encode,
    "gzip": lambda data: gzip.compress(data, mtime=0),
    "zlib": zlib.compress,
    "zstd": lambda data: zstandard.compress(data + b" padding" * 20),
    "bzip2": bz2.compress,
    "xz": lambda data: lzma.compress(data + b" padding" * 20),
}


def scan(spark, texts, **settings):
    rows_by_id = collect_by_id(
        scan_secrets(create_documents_df(spark, enumerate(texts)), **settings)
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def extract_findings(text, row):
    return [
        (kind, text[start:end], layers) for kind, start, end, layers in row.findings
    ]


def test_plaintext_matches_are_leftmost_and_meet_minimum_length(spark):
    cases = {
        f"\U0001f600 {KEY} {ASSIGNMENT}": [("access", KEY), ("assign", ASSIGNMENT)],
        f"token={HEX}": [("assign", f"token={HEX}"), ("hex", HEX)],
        f"token=short {KEY[:-1]} {HEX[:23]} {HEX.upper()}": [],
        "secret=token =abcdefgh, ſecret=abcdefgh, token\t=abcdefgh": [],
    }
    for (text, expected), row in zip(cases.items(), scan(spark, list(cases))):
        assert extract_findings(text, row) == [(*finding, []) for finding in expected]


def test_decodes_nested_encodings_and_maps_spans_to_source_text(spark):
    chains = [
        ["url"],
        ["unicode"],
        ["html", "url"],
        ["base64"] * 12,
        ["url", "gzip", "base64"],
    ]
    chains += [
        ["base64", name, "url"] for name in ("gzip", "zlib", "zstd", "bzip2", "xz")
    ]
    texts = []
    for chain in chains:
        data = KEY.encode()
        for name in reversed(chain):
            data = ENCODERS[name](data)
        texts.append(f"é中 {data.decode()} end")
    for chain, text, row in zip(chains, texts, scan(spark, texts)):
        spans = [
            span
            for kind, span, layers in extract_findings(text, row)
            if layers == chain
        ]
        assert (
            len(spans) == 1 and text[3:-4].startswith(spans[0]) and row.complete
        ), chain
        assert len(spans[0]) > 0.7 * len(text[3:-4])


def test_spans_cover_only_the_secret(spark):
    url_encoded = quote(quote(ASSIGNMENT))
    homoglyph_key = "Ａ\u200b" + KEY[1:]
    padded = f"{'x' * 50} {KEY}. {'y' * 50}".encode()
    urlsafe_b64 = base64.urlsafe_b64encode(padded).decode()
    mime_b64 = base64.encodebytes(padded).decode()
    texts = [
        f"%20 {url_encoded}&a",
        f"a {homoglyph_key} b",
        f"a.org/p/{urlsafe_b64} {urlsafe_b64}",
        mime_b64,
        f"%20{KEY}",
    ]
    assert [extract_findings(*pair) for pair in zip(texts, scan(spark, texts))] == [
        [("assign", url_encoded, ["url", "url"])],
        [("access", homoglyph_key, ["lookalike"])],
        [("access", urlsafe_b64[68:95], ["base64"])] * 2,
        [("access", mime_b64[68:96], ["base64"])],
        [("access", KEY, [])],
    ]


def test_reports_decompression_bombs_and_tolerates_corrupt_data(spark):
    bombs = [
        compress(bytes(20_000_000)) for compress in (zlib.compress, zstandard.compress)
    ]
    corrupted = gzip.compress(KEY.encode())[:-8], b"\x1f\x8b\x08" + bytes(
        range(200, 240)
    )
    texts = [
        f"{base64.b64encode(data).decode()} {HEX}" for data in (*bombs, *corrupted)
    ]
    rows = scan(spark, texts, max_decoded=1000)
    assert [(row.complete, len(row.findings)) for row in rows] == [
        (0, 1),
        (0, 1),
        (1, 2),
        (1, 1),
    ]


def test_edge_case_rows_have_no_findings(spark):
    result = scan_secrets(create_documents_df(spark, EDGE_CASE_ROWS))
    assert collect_sorted(result, "findings", "complete") == [([], True)] * len(
        EDGE_CASE_ROWS
    )
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()


def test_secret_counts_match_reference_sql(spark, medium_dir):
    result = queries.secret_scan(spark, medium_dir)
    assert_matches_sql(
        result.select(result.columns[:4]), queries.SECRET_COUNTS_SQL, medium_dir
    )
    leaks = result.filter("n_assign > 0 AND spans RLIKE '^assign:[0-9]+:[0-9]+,hex:'")
    assert {*collect_sorted(leaks.selectExpr("sha2(spans, 256) = base_sha256"))} == {
        (True,)
    }
