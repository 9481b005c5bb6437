"""Line tables: one row per line of a stored file.

A line table has ``object_id``, ``line_no`` and ``line``.  Re-delivered rows
repeat an (object_id, line_no) exactly; :func:`distinct_lines` keeps one.
Whole texts held in a column become a line table with :func:`lines_from_column`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddpairs.functions.text import BOM

LINE_ID = ["object_id", "line_no"]

# Line terminators: CR LF, LF, or a lone CR.
EOL = "\r\n|\n|\r"


def distinct_lines(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (object_id, line_no).

    Re-delivered copies are exact copies of the row, so any deterministic
    projection of them is equal too and ``distinct`` keeps one row per id.
    That plans a hash aggregate even when the row carries text, where
    ``dropDuplicates`` would need ``first`` of a string and fall back to a
    sort-based aggregate.  Apply it to the narrowest projection that still
    carries what a job needs (parsed numbers rather than the text): the
    shuffle it costs moves only those columns, hashed on whole rows, which
    spreads even an object holding a large share of all lines evenly.

    ``keys`` is for tables whose copies are not exact: then one row per key
    is kept with ``dropDuplicates``.
    """
    if keys is None:
        return lines.distinct()
    return lines.dropDuplicates(keys)


def lines_from_column(
    texts: DataFrame,
    text_col: str = "content",
    id_col: str = "object_id",
) -> DataFrame:
    """Split whole texts into ``(object_id, line_no, line)`` rows.

    Rows repeating an id are exact copies and count once.  Lines end at CR LF, LF or a lone CR; a
    terminator at the very end adds no empty line, so an empty text has no
    lines while blank lines inside are kept.  A leading byte-order mark is
    removed and NULL texts give no rows.  ``line_no`` is 1-based.
    """
    content = F.col(text_col)
    no_bom = F.when(content.startswith(BOM), content.substr(F.lit(2), F.length(content))).otherwise(
        content
    )
    body = F.regexp_replace(no_bom, "(\r\n|\n|\r)\\z", "")
    parts = F.when(no_bom == "", F.array().cast("array<string>")).otherwise(F.split(body, EOL, -1))
    return (
        texts.where(content.isNotNull())
        .select(id_col, text_col)
        .distinct()
        .select(F.col(id_col).alias("object_id"), F.posexplode(parts).alias("pos", "line"))
        .select("object_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )


def union_inputs(*line_tables: DataFrame) -> DataFrame:
    """Concatenate line tables, keeping every row (a UNION ALL of inputs).

    Parity is taken over the union of inputs, never over a union of results:
    a pair odd in each of two inputs is even in both together.
    """
    first, *rest = [t.select("object_id", "line_no", "line") for t in line_tables]
    for t in rest:
        first = first.unionByName(t)
    return first
