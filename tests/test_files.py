"""Real files in temporary folders: prefix scans, line endings, gzip, and the TSV sink."""

from __future__ import annotations

import gzip
import os

import pytest
from oddpairs.plans.jobs import OutputInsideInput, check_output_outside


def write(path: str, text: str, binary: bytes | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(binary if binary is not None else text.encode("utf-8"))


@pytest.fixture()
def store(tmp_dir):
    root = os.path.join(tmp_dir, "bucket")
    # file1: CSV without a final newline; file2: TSV with CRLF and a byte-order mark
    write(f"{root}/input/file1.csv", "stock,shelf\n12,40\n12,40\n12,41\n90,7\n15,3")
    write(f"{root}/input/file2.csv", "\ufeffstock shelf\r\n12\t41\r\n61\t8\r\n61\t8\r\n61\t8\r\n")
    # a folder matching the prefix, with a file one level down and one deeper
    write(f"{root}/input_more/part.tsv", "a;b\n77,\n77,\n77,\n,5\n")
    write(
        f"{root}/input_more/deep/part.gz",
        "",
        gzip.compress("first\tsecond\n\t19\n33\t\n15\t3\n".encode()),
    )
    # hidden and temporary names are skipped by prefix scans
    write(f"{root}/input_more/_tmp.csv", "9,9\n")
    write(f"{root}/input_more/.hidden.csv", "9,9\n")
    write(f"{root}/other/file.csv", "8,8\n")
    return root


def odd(df):
    return sorted((r["key"], r["value"]) for r in df.collect())


@pytest.mark.parametrize("output", ["/data/in", "/data/in/", "/data", "/data/x/../in", "/data//in/sub", "/"])
def test_output_that_overlaps_the_input_is_refused(output):
    with pytest.raises(OutputInsideInput):
        check_output_outside("/data/in/", output)


@pytest.mark.parametrize(
    "prefix,output",
    [("batch/", "batch"), ("batch/", "batch/x"), ("batch", "batch_out"), ("a/in-", "a"), ("", "x"), ("s3a://b/in/", "s3a://b"), ("s3a://b/", "s3a://b/x")],
)
def test_output_that_overlaps_a_prefix_is_refused(prefix, output):
    with pytest.raises(OutputInsideInput):
        check_output_outside(prefix, output)


def test_output_beside_the_input_is_accepted():
    check_output_outside("/data/in/", "/data/out")
    check_output_outside("s3a://b/in/", "s3a://b/out/in")
    check_output_outside("batch/", "results/odd_pairs")
    # A folder whose name only begins like the input's.
    check_output_outside("batch/", "batch_out/x")
    check_output_outside("/data/in/", "/data/in_out")
    check_output_outside("s3a://b/in/", "s3a://b/in2/")
