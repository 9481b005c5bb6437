"""Composite parity jobs over line tables.

A line table has a ``line`` column and, when it comes from the landing tables,
``object_id`` and ``line_no`` identifying each physical line (re-delivered
copies repeat them).  The plan of the flagship job is::

    scan -> clean, header filter, zero-fill, split, read integers   (one stage)
         -> partial distinct of (object_id, line_no, key, value) -> shuffle -> distinct
         -> partial count on (key, value) -> shuffle -> count, keep odd

Parsing happens before the first shuffle, so it moves four numbers per line
instead of the text.  Hashing on the line id spreads a huge object
evenly, and the partial count collapses a hot key to one row per distinct
value per task before the second shuffle.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddpairs.functions import strict as S
from oddpairs.operators import lines as L
from oddpairs.operators import parity as Q
from oddpairs.operators import parse as P
from oddpairs.operators.rows import keep_rows
from oddpairs.session import checkpoint_root
from oddpairs.sources.lines import LINE_ID, distinct_lines

LENIENT = "lenient"
STRICT = "strict"
ALL = "all"
ONE = "one"
MODES = (LENIENT, STRICT)
PICKS = (ALL, ONE)


class InvalidSetting(ValueError):
    """An unknown parse mode or pick."""


def normalize_setting(value: str | None, allowed: tuple[str, ...], default: str) -> str:
    """Case-insensitive setting with NULL meaning the default."""
    v = default if value is None else value.lower()
    if v not in allowed:
        raise InvalidSetting(f"{value!r} is not one of {', '.join(allowed)}")
    return v


def _ids(lines: DataFrame, id_cols: list[str] | None) -> list[str]:
    if id_cols is None:
        return [c for c in LINE_ID if c in lines.columns]
    return id_cols


def _of_objects(parsed: DataFrame, objects: DataFrame | None) -> DataFrame:
    """Parsed rows of the given objects only (a semi-join on the narrow parsed rows).

    Joining after parsing moves a few numbers per line instead of the text
    when Spark cannot broadcast the object set and shuffles both sides.
    """
    if objects is None:
        return parsed
    return parsed.join(objects.select("object_id"), "object_id", "left_semi")


def lenient_pairs(
    lines: DataFrame,
    id_cols: list[str] | None = None,
    signed_keys: bool = False,
    objects: DataFrame | None = None,
    bom: bool = True,
) -> DataFrame:
    """Clean, drop headers and parse leniently; one row per distinct line id.

    ``objects`` restricts the result to the lines of those objects; ``bom``
    off keeps a leading byte-order mark (for lines split from whole texts).
    Without id columns (a scan of real files, where each line is read once)
    no de-duplication is needed or done.
    """
    ids = _ids(lines, id_cols)
    pairs = P.parse_pairs_lenient(
        L.clean_lines(lines.select(*ids, "line"), bom=bom), signed_keys=signed_keys, keep=ids
    )
    pairs = _of_objects(pairs, objects)
    return distinct_lines(pairs) if ids else pairs


def strict_pairs(
    lines: DataFrame, id_cols: list[str] | None = None, objects: DataFrame | None = None
) -> DataFrame:
    """Clean, drop headers and parse strictly; fails on a malformed data line.

    With line ids, only the numbers, the reason and the ids go on from the
    scan; the check runs after the restriction to ``objects``, so malformed
    lines of other objects do not fail the job, and its error names the
    object and line number.
    """
    ids = _ids(lines, id_cols)
    clean = L.clean_lines(lines.select(*ids, "line"))
    if not ids:
        return P.parse_pairs_strict(clean)
    classified = _of_objects(P.classify_strict(clean, keep_line=False), objects)
    checked = keep_rows(classified, S.failure_check("reason", S.line_position()))
    return distinct_lines(checked.drop("reason"))


def smallest_odd_value(pairs: DataFrame) -> DataFrame:
    """Per key with an odd-count value, its smallest such value."""
    return Q.odd_pairs(pairs).groupBy("key").agg(F.min("value").alias("value"))


def odd_occurrences_all(
    lines: DataFrame, id_cols: list[str] | None = None, signed_keys: bool = False, bom: bool = True
) -> DataFrame:
    """Every (key, value) with an odd count over all lines, parsed leniently."""
    return Q.odd_pairs(lenient_pairs(lines, id_cols, signed_keys, bom=bom))


def odd_occurrences_one(lines: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Smallest odd-count value per key over all lines, parsed strictly."""
    return smallest_odd_value(strict_pairs(lines, id_cols))


def odd_occurrences(
    lines: DataFrame,
    mode: str | None = LENIENT,
    pick: str | None = ALL,
    id_cols: list[str] | None = None,
    objects: DataFrame | None = None,
) -> DataFrame:
    """The parity answer in either parse mode, all odd values or the smallest per key.

    ``objects`` restricts the answer to the lines of those objects.
    """
    mode = normalize_setting(mode, MODES, LENIENT)
    pick = normalize_setting(pick, PICKS, ALL)
    if mode == LENIENT:
        pairs = lenient_pairs(lines, id_cols, objects=objects)
    else:
        pairs = strict_pairs(lines, id_cols, objects=objects)
    return Q.odd_pairs(pairs) if pick == ALL else smallest_odd_value(pairs)


class OutputInsideInput(ValueError):
    """The output folder is, holds or lies inside the input: writing it could delete or re-read the input."""


def _normal_path(path: str) -> str:
    """``path`` without ``.``, ``..``, doubled or trailing slashes; a URI keeps its scheme and host."""
    scheme, mark, rest = path.partition("://")
    if not mark:
        return posixpath.normpath(path) if path else ""
    host, slash, inner = rest.partition("/")
    return f"{scheme}://{host}" + posixpath.normpath("/" + inner).rstrip("/")


def check_output_outside(prefix: str, output: str) -> None:
    """Refuse an output that starts with the input prefix, or whose folder holds what the prefix selects.

    A prefix that ends with a slash is a folder: ``batch_out/x`` lies outside ``batch/``.
    """
    source, target = _normal_path(prefix), _normal_path(output)
    if prefix.endswith("/"):
        source = source.rstrip("/") + "/"
    if output.startswith(prefix) or target.startswith(source) or source.startswith(target.rstrip("/") + "/"):
        raise OutputInsideInput(f"output {output!r} overlaps the input prefix {prefix!r}")


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` to completion into the checkpoint folder and cut its lineage.

    A job that can fail (strict parsing) fails here, before any output folder
    is touched, and a lost executor later re-reads the checkpoint instead of
    recomputing from the input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
