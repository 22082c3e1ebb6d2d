"""Fixity tests using synthetic pages and deliberately corrupted archive replicas."""

import base64
import gzip
import hashlib
import shutil
from datetime import datetime, timezone
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.llm.fixity import MerkleTree, audit_replica
from salesmart.llm.warc import build_response_record, scan_file, scan_warc, write_warc
from salesmart.operators.frames import create_literal_df
from tests.llm.corpus import prose
from tests.support import rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWLED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
RECORDS = [
    build_response_record(n, f"http://{n}.example", prose(n, 90).encode(), "2025")
    for n in range(12)
]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
PLAIN_RECORDS = list(map(gzip.decompress, RECORDS))
PLAIN_OFFSETS = [0, *accumulate(map(len, PLAIN_RECORDS))]
SMALL_RANGES = (12, 10)


def build_merkle_tree(spark, folder, files, suffix=".warc.gz"):
    for name, content in files.items():
        (folder / "archive" / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / "archive" / f"{name}{suffix}").write_bytes(content)
    return MerkleTree.build(
        spark, str(folder / "archive"), str(folder / "tree"), SMALL_RANGES
    )


@pytest.fixture(scope="module")
def originals():
    return dict.fromkeys(
        ["sound", "2025/flip 100%", "cut", "swapped", "lost"], b"".join(RECORDS)
    )


@pytest.fixture(scope="module")
def baseline(spark, tmp_path_factory, originals):
    return build_merkle_tree(spark, tmp_path_factory.mktemp("baseline"), originals)


@settings(deadline=None)
@given(st.integers(0, OFFSETS[-1] - 1), st.integers(1, 255))
def test_corrupt_byte_affects_only_its_record(position, xor_mask):
    data = bytearray(b"".join(RECORDS))
    before = list(scan_file(pa.BufferReader(bytes(data))))
    data[position] ^= xor_mask
    after = list(scan_file(pa.BufferReader(bytes(data))))
    assert [record.offset for record in after] == OFFSETS[:-1]
    [changed] = set(after) - set(before)
    assert changed.offset <= position < changed.offset + changed.length


@settings(deadline=None, max_examples=500)
@given(st.integers(0, PLAIN_OFFSETS[-1] - 1), st.integers(1, 255))
def test_corrupt_byte_in_uncompressed_file_affects_only_its_record(position, xor_mask):
    data = bytearray(b"".join(PLAIN_RECORDS))
    before = set(scan_file(pa.BufferReader(bytes(data)), compressed=False))
    data[position] ^= xor_mask
    after = set(scan_file(pa.BufferReader(bytes(data)), compressed=False))
    [changed] = before - after
    assert (
        changed.sound and changed.offset <= position < changed.offset + changed.length
    )
    assert sum(record.length for record in after - before) == changed.length


@pytest.mark.parametrize(
    ("declared", "sound"),
    [
        (b"sha1:" + base64.b32encode(hashlib.sha1(b"block").digest()), True),
        (b"SHA-256:" + base64.b64encode(hashlib.sha256(b"block").digest()), True),
        (b"md5:" + hashlib.md5(b"block").hexdigest().encode(), True),
        (b"sha1:" + base64.b32encode(hashlib.sha1(b"other").digest()), False),
        (b"unheard-of:1234", True),
    ],
)
def test_validates_uncompressed_record_against_block_digest(declared, sound):
    header = b"WARC/1.0\r\nContent-Length: 5\r\nWARC-Block-Digest: " + declared
    [record] = scan_file(
        pa.BufferReader(header + b"\r\n\r\nblock\r\n\r\n"), compressed=False
    )
    assert record.sound == sound


def test_reports_adjacent_corrupt_records_separately():
    data = bytearray(b"".join(RECORDS))
    for index in (3, 4):
        data[OFFSETS[index] + 99] ^= 1
    corrupt_offsets = [
        record.offset
        for record in scan_file(pa.BufferReader(bytes(data)))
        if not record.sound
    ]
    assert corrupt_offsets == OFFSETS[3:5]


def test_writes_valid_record_for_every_page(spark, tmp_path):
    long_html = prose("long", 300_000)
    nested_warc = "WARC/1.1\r\n\r\n\x1f\x8b\x08"
    rows = [
        (1, "http://a.example/ é\r\nX: y", long_html),
        (None, None, None),
        *[(2, "", nested_warc)] * 2,
    ]
    pages = (
        create_literal_df(spark, rows, PAGES_SCHEMA)
        .withColumn("text", F.lit("unrelated"))
        .coalesce(1)
    )
    files = write_warc(pages, str(tmp_path), CRAWLED_AT, file_bytes=10_000)
    assert rows_of(files.select("n_records")) == [(1,), (3,)]
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert (
        content.count(long_html.encode()) == 1
        and content.count(nested_warc.encode()) == 2
    )
    target_uris = ["about:blank"] * 3 + ["http://a.example/%20é%0D%0AX:%20y"]
    scanned = scan_warc(spark, str(tmp_path)).select("target_uri", "sound")
    assert rows_of(scanned) == [(uri, True) for uri in target_uris]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path), CRAWLED_AT)


def test_audit_locates_corrupt_missing_unexpected_and_altered_records(
    spark, tmp_path, originals, baseline
):
    flipped = bytearray(originals["sound"])
    flipped[OFFSETS[4] + 99] ^= 1
    files = {
        "sound": originals["sound"],
        "2025/flip 100%": flipped,
        "cut": originals["cut"][: OFFSETS[10] + 5],
        "swapped": b"".join([*RECORDS[:-1], RECORDS[0]]),
        "stray": RECORDS[3],
    }
    findings = audit_replica(baseline, build_merkle_tree(spark, tmp_path, files))
    assert rows_of(findings.select("file", "offset", "finding", "target_uri")) == [
        ("2025/flip 100%.warc.gz", OFFSETS[4], "corrupt", "http://4.example"),
        ("cut.warc.gz", OFFSETS[10], "corrupt", "http://10.example"),
        ("cut.warc.gz", OFFSETS[11], "missing", "http://11.example"),
        *(
            ("lost.warc.gz", OFFSETS[n], "missing", f"http://{n}.example")
            for n in range(12)
        ),
        ("stray.warc.gz", 0, "unexpected", "http://3.example"),
        ("swapped.warc.gz", OFFSETS[11], "altered", "http://11.example"),
    ]


def test_audit_reports_records_after_inserted_or_deleted_bytes_as_moved(
    spark, tmp_path
):
    first, second, third = PLAIN_RECORDS[:3]
    original = first + second + third + third
    offsets = PLAIN_OFFSETS
    files = {
        "longer": first + second + b"noise" + third + third,
        "rotten": original[: offsets[2] - 9] + b"#" + original[offsets[2] - 8 :],
        "shorter": original[: offsets[2] - 20] + original[offsets[2] - 13 :],
    }
    intact_tree = build_merkle_tree(
        spark, tmp_path / "sound", dict.fromkeys(files, original), ".warc"
    )
    findings = audit_replica(
        intact_tree, build_merkle_tree(spark, tmp_path / "damaged", files, ".warc")
    )
    assert rows_of(findings.select("file", "offset", "finding", "found_offset")) == [
        ("longer.warc", offsets[2], "corrupt", offsets[2]),
        ("longer.warc", offsets[2], "moved", offsets[2] + 5),
        ("longer.warc", offsets[3], "moved", offsets[3] + 5),
        ("rotten.warc", offsets[1], "corrupt", offsets[1]),
        ("shorter.warc", offsets[1], "corrupt", offsets[1]),
        ("shorter.warc", offsets[2], "moved", offsets[2] - 7),
        ("shorter.warc", offsets[3], "moved", offsets[3] - 7),
    ]


def test_audit_skips_matching_subtrees(spark, tmp_path, originals, baseline):
    replica = build_merkle_tree(
        spark, tmp_path, originals | {"cut": b"".join(RECORDS[:-1])}
    )
    assert replica.root() != baseline.root()
    # Drop the intact files' leaves, so their records are reported as missing if the audit reads them.
    leaf_dir = max((tmp_path / "tree").iterdir()).name
    shutil.copytree(
        replica.folder, tmp_path / "hollow", ignore=shutil.ignore_patterns(leaf_dir)
    )
    replica.levels()[-1].filter("file = 'cut.warc.gz'").write.parquet(
        f"{tmp_path}/hollow/{leaf_dir}"
    )
    pruned_tree = MerkleTree(spark, f"{tmp_path}/hollow")
    assert rows_of(audit_replica(baseline, pruned_tree).select("offset")) == [
        (OFFSETS[11],)
    ]
    assert audit_replica(replica, pruned_tree).isEmpty()


def test_empty_archive_has_no_root_and_all_records_are_missing(
    spark, tmp_path, baseline
):
    assert write_warc(
        create_literal_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/archive", CRAWLED_AT
    ).isEmpty()
    empty_tree = build_merkle_tree(spark, tmp_path, {})
    assert empty_tree.root() is None and audit_replica(empty_tree, empty_tree).isEmpty()
    assert rows_of(audit_replica(baseline, empty_tree).groupBy("finding").count()) == [
        ("missing", 60)
    ]
