"""Command line: publish the odd-count pairs of a file set as one TSV.

    python -m oddpairs INPUT_PREFIX OUTPUT [--recursive] [--mode lenient|strict] [--pick all|one]

INPUT_PREFIX is any Hadoop path prefix (``s3a://bucket/incoming/``,
``hdfs:///landing/batch_``, a local path); every file whose path starts with it
is read, whatever its extension.  OUTPUT is a folder that is replaced by one
headed tab-separated part file.  Store credentials and endpoints are Spark
settings (``--conf spark.hadoop.fs.s3a.*`` with spark-submit), not options here.
"""

from __future__ import annotations

import argparse
import sys

from oddpairs.plans.entry_points import files_to_tsv_uri
from oddpairs.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="oddpairs", description=__doc__.splitlines()[0])
    parser.add_argument("input_prefix")
    parser.add_argument("output")
    parser.add_argument("--recursive", action="store_true", help="include files at any depth")
    parser.add_argument("--mode", default="lenient", help="lenient (default) or strict")
    parser.add_argument("--pick", default="all", help="all odd values (default) or the smallest one")
    parser.add_argument("--files", type=int, default=1, help="part files to write (default 1)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session("oddpairs", master=args.master)
    try:
        written = files_to_tsv_uri(
            spark, args.input_prefix, args.output, args.recursive, args.mode, args.pick, args.files
        )
        print(f"wrote {written.count()} rows to {args.output}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
