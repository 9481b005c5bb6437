"""DuckDB SQL stating the expected answer of landing jobs, for testing them.

Each constant is one query over the landing tables registered as views under
their own names.  They restate the parsing rules independently in SQL (RE2
regular expressions, DuckDB string functions), so comparing a job with its
constant checks the Spark expressions against a second formulation.
"""

from __future__ import annotations

# Java's white space as an RE2 character class (tab, LF, VT, FF, CR,
# U+001C-U+001F, space, and the Unicode space separators except no-break
# spaces, plus the line and paragraph separators).
_JAVA_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]"


def _lenient_int(x: str) -> str:
    t = rf"regexp_replace({x}, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')"
    return (
        rf"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+|[0-9]*\.[0-9]*)$') "
        rf"THEN TRY_CAST(regexp_replace({t}, '^([+-]?)([0-9]*)(\.[0-9]*)?$', '\10\2') AS INTEGER) END"
    )


def _strict_int(x: str) -> str:
    t = rf"regexp_replace(coalesce({x}, ''), '^{_JAVA_WS}+|{_JAVA_WS}+$', '', 'g')"
    return (
        rf"CASE WHEN {t} = '' THEN 0 WHEN regexp_matches({t}, '^[+-]?[0-9]+$') "
        rf"THEN TRY_CAST({t} AS INTEGER) END"
    )


_DATA = r"regexp_matches(line, '^[0-9,\t]')"

# object_lines once per (object_id, line_no), one leading BOM and one trailing CR removed.
_CLEAN = r"""
clean AS (
  SELECT object_id, line_no,
         CASE WHEN ends_with(l0, chr(13)) THEN left(l0, length(l0) - 1) ELSE l0 END AS line
  FROM (SELECT DISTINCT object_id, line_no,
               CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l0
        FROM object_lines) t0)"""


def _lenient_from(source: str, data_rule: str = _DATA) -> str:
    """CTE ``lenient(object_id, line_no, key, value)`` over a cleaned line relation."""
    return rf"""
lenient AS (
  SELECT object_id, line_no, {_lenient_int('f[1]')} AS key, {_lenient_int('f[2]')} AS value
  FROM (SELECT object_id, line_no,
               regexp_split_to_array(
                 CASE WHEN left(v, 1) IN (',', chr(9)) THEN '0,' || substr(v, 2) ELSE v END,
                 '[,\t]') AS f
        FROM (SELECT object_id, line_no,
                     CASE WHEN right(line, 1) IN (',', chr(9))
                          THEN left(line, length(line) - 1) || ',0' ELSE line END AS v
              FROM {source} WHERE {data_rule}) t1) t2)"""


_STRICT = rf"""
strict_fields AS (
  SELECT object_id, line_no, line, d,
         CASE WHEN d IS NULL THEN NULL
              WHEN rtrim(line, d) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, d), d) END AS fs
  FROM (SELECT object_id, line_no, line,
               CASE WHEN contains(line, ',') THEN ',' WHEN contains(line, chr(9)) THEN chr(9) END AS d
        FROM clean WHERE {_DATA}) s0),
strict_parsed AS (
  SELECT object_id, line_no, line, fs, d,
         {_strict_int('fs[1]')} AS k, {_strict_int('fs[2]')} AS v
  FROM strict_fields),
strict_checked AS (
  SELECT object_id, line_no, line,
         CASE WHEN d IS NULL THEN 'no_delimiter'
              WHEN len(fs) > 2 THEN 'too_many_fields'
              WHEN k IS NULL OR v IS NULL THEN 'bad_integer' END AS reason,
         k, v
  FROM strict_parsed),
strict AS (
  SELECT object_id, line_no, line, reason,
         CASE WHEN reason IS NULL THEN k END AS k, CASE WHEN reason IS NULL THEN v END AS v
  FROM strict_checked)"""


ODD_OCCURRENCES_ALL_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')}
SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1"""

SIGNED_KEY_ODD_PAIRS_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean', r"regexp_matches(line, '^([0-9,\t]|[+-][0-9])')")}
SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1"""

PARSE_PAIRS_LENIENT_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')}
SELECT object_id, line_no, key, value FROM lenient"""

KEEP_DATA_LINES_SQL = f"""
WITH {_CLEAN}
SELECT object_id, line_no, line FROM clean WHERE {_DATA}"""

KEEP_DIGIT_LINES_SQL = f"""
WITH {_CLEAN}
SELECT object_id, line_no, line FROM (
  SELECT object_id, line_no,
         CASE WHEN left(line, 1) IN (',', chr(9)) THEN '0,' || substr(line, 2) ELSE line END AS line
  FROM clean) t WHERE regexp_matches(line, '^[0-9]')"""

FILL_EMPTY_VALUE_SQL = f"""
WITH {_CLEAN}
SELECT object_id, line_no,
       CASE WHEN right(line, 1) IN (',', chr(9)) THEN left(line, length(line) - 1) || ',0' ELSE line END AS line
FROM clean"""

FILL_EMPTY_KEY_SQL = f"""
WITH {_CLEAN}
SELECT object_id, line_no,
       CASE WHEN left(line, 1) IN (',', chr(9)) THEN '0,' || substr(line, 2) ELSE line END AS line
FROM clean"""

FILL_EMPTY_FIELDS_SQL = f"""
WITH {_CLEAN}
SELECT object_id, line_no,
       CASE WHEN left(v, 1) IN (',', chr(9)) THEN '0,' || substr(v, 2) ELSE v END AS line
FROM (SELECT object_id, line_no,
             CASE WHEN right(line, 1) IN (',', chr(9)) THEN left(line, length(line) - 1) || ',0' ELSE line END AS v
      FROM clean) t"""

SPLIT_FIELDS_SQL = rf"""
WITH {_CLEAN}
SELECT object_id, line_no, regexp_split_to_array(line, '[,\t]') AS fields,
       CAST(len(regexp_split_to_array(line, '[,\t]')) AS INTEGER) AS n_fields
FROM clean"""

DETECT_DELIMITER_SQL = f"""
WITH {_CLEAN}
SELECT object_id, line_no, line,
       CASE WHEN contains(line, ',') THEN ',' WHEN contains(line, chr(9)) THEN chr(9) END AS delimiter
FROM clean"""

INT_OR_ZERO_SQL = rf"""
WITH {_CLEAN}
SELECT object_id, line_no, field, {_strict_int('field')} AS int_value
FROM (SELECT object_id, line_no, regexp_split_to_array(line, '[,\t]')[1] AS field FROM clean) t"""

REJECTED_LINE_REPORT_SQL = f"""
WITH {_CLEAN}, {_STRICT}
SELECT object_id, line_no, line, reason FROM strict WHERE reason IS NOT NULL"""

QUARANTINE_PARSE_SQL = f"""
WITH {_CLEAN}, {_STRICT}
SELECT object_id, line_no, k AS key, v AS value FROM strict WHERE reason IS NULL"""

ODD_OCCURRENCES_QUARANTINED_SQL = f"""
WITH {_CLEAN}, {_STRICT}
SELECT key, min(value) AS value FROM (
  SELECT k AS key, v AS value FROM strict WHERE reason IS NULL
  GROUP BY k, v HAVING count(*) % 2 = 1) t
GROUP BY key"""

REJECT_SUMMARY_BY_OBJECT_SQL = f"""
WITH {_CLEAN}, {_STRICT},
outcome AS (
  SELECT c.object_id, CASE WHEN s.object_id IS NULL THEN 'header' ELSE coalesce(s.reason, 'ok') END AS o
  FROM clean c LEFT JOIN strict s USING (object_id, line_no))
SELECT object_id, count(*) AS n_lines,
       count(*) FILTER (WHERE o = 'header') AS n_headers,
       count(*) FILTER (WHERE o = 'ok') AS n_ok,
       count(*) FILTER (WHERE o = 'no_delimiter') AS n_no_delimiter,
       count(*) FILTER (WHERE o = 'too_many_fields') AS n_too_many_fields,
       count(*) FILTER (WHERE o = 'bad_integer') AS n_bad_integer
FROM outcome GROUP BY object_id"""

PARSE_MODE_DIFFERENCES_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')}, {_STRICT}
SELECT s.object_id, s.line_no, s.line, l.key AS lenient_key, l.value AS lenient_value,
       s.k AS strict_key, s.v AS strict_value, s.reason
FROM strict s JOIN lenient l USING (object_id, line_no)
WHERE l.key IS DISTINCT FROM s.k OR l.value IS DISTINCT FROM s.v"""

_KV = "kv_pairs"

PAIR_COUNTS_SQL = f"SELECT key, value, count(*) AS n FROM {_KV} GROUP BY key, value"

ODD_PAIRS_SQL = f"SELECT key, value FROM {_KV} GROUP BY key, value HAVING count(*) % 2 = 1"

ODD_VALUE_PER_KEY_SQL = f"""
SELECT key, min(value) FILTER (WHERE value IS NOT NULL AND n % 2 = 1) AS value
FROM (SELECT key, value, count(*) AS n FROM {_KV} WHERE key IS NOT NULL GROUP BY key, value) t
GROUP BY key"""

RESOLVED_KEYS_SQL = f"""
SELECT key, min(value) AS value
FROM (SELECT key, value FROM {_KV} WHERE key IS NOT NULL AND value IS NOT NULL
      GROUP BY key, value HAVING count(*) % 2 = 1) t
GROUP BY key"""

VALUES_BY_KEY_SQL = f"""
SELECT key, coalesce(list(value ORDER BY value) FILTER (WHERE value IS NOT NULL), []::INTEGER[]) AS values
FROM {_KV} WHERE key IS NOT NULL GROUP BY key"""

XOR_SHORTCUT_SQL = f"""
SELECT key, bit_xor(value) AS xor_value FROM {_KV}
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key HAVING count(*) % 2 = 1"""

CONTRACT_AUDIT_SQL = f"""
SELECT key, sum(n)::BIGINT AS n_rows, count(*) AS n_values,
       count(*) FILTER (WHERE n % 2 = 1) AS n_odd_values,
       CASE count(*) FILTER (WHERE n % 2 = 1) WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'several' END AS status
FROM (SELECT key, value, count(*) AS n FROM {_KV}
      WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, value) t
GROUP BY key"""

LINE_CONTRACT_VIOLATIONS_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')},
counts AS (SELECT key, value, count(*) AS n FROM lenient
           WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, value)
SELECT key, count(*) FILTER (WHERE n % 2 = 1) AS n_odd_values,
       coalesce(list(value ORDER BY value) FILTER (WHERE n % 2 = 1), []::INTEGER[]) AS odd_values
FROM counts GROUP BY key HAVING count(*) FILTER (WHERE n % 2 = 1) <> 1"""

NULL_PAIR_REPORT_SQL = f"""
SELECT load_batch, count(*) AS n_rows,
       count(*) FILTER (WHERE key IS NULL) AS n_null_key,
       count(*) FILTER (WHERE value IS NULL) AS n_null_value,
       count(*) FILTER (WHERE key IS NULL AND value IS NULL) AS n_null_both
FROM {_KV} GROUP BY load_batch"""

KV_BATCH_REPLAY_SQL = f"""
WITH batches AS (SELECT load_batch, count(*) AS r FROM {_KV} GROUP BY load_batch),
per AS (SELECT key, value, load_batch, count(*) AS n FROM {_KV} GROUP BY key, value, load_batch),
flips AS (SELECT load_batch,
                 CASE WHEN row_number() OVER (PARTITION BY key, value ORDER BY load_batch) % 2 = 1
                      THEN 1 ELSE -1 END AS d
          FROM per WHERE n % 2 = 1),
changes AS (SELECT load_batch, sum(d) AS d FROM flips GROUP BY load_batch)
SELECT b.load_batch,
       sum(b.r) OVER (ORDER BY b.load_batch)::BIGINT AS n_rows,
       sum(coalesce(c.d, 0)) OVER (ORDER BY b.load_batch)::BIGINT AS n_odd_pairs
FROM batches b LEFT JOIN changes c USING (load_batch)"""

_OBJECTS = "(SELECT DISTINCT * FROM store_objects) so"
_VISIBLE = r"NOT regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[_.]')"


def _selected_objects(bucket: str, prefix: str, recursive: bool) -> str:
    depth = (
        ""
        if recursive
        else f" AND length(substr(object_key, {len(prefix) + 1})) - "
        f"length(replace(substr(object_key, {len(prefix) + 1}), '/', '')) <= 1"
    )
    return (
        f"SELECT DISTINCT object_id FROM store_objects WHERE bucket = '{bucket}' "
        f"AND starts_with(object_key, '{prefix}') AND {_VISIBLE}{depth}"
    )


def scan_lines_sql(bucket: str, prefix: str, recursive: bool) -> str:
    """Lines of the objects a prefix scan selects, unchanged."""
    return f"""
SELECT DISTINCT object_id, line_no, line FROM object_lines
WHERE object_id IN ({_selected_objects(bucket, prefix, recursive)})"""


def files_to_tsv_sql(bucket: str, prefix: str, recursive: bool) -> str:
    """Odd pairs (lenient, all) of the objects a prefix scan selects."""
    clean = _CLEAN.replace(
        "FROM object_lines) t0)",
        f"FROM object_lines WHERE object_id IN ({_selected_objects(bucket, prefix, recursive)})) t0)",
    )
    return f"""
WITH {clean}, {_lenient_from('clean')}
SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1"""


_TEXT_LINES = r"""
text_lines AS (
  SELECT object_id, CAST(pos AS INTEGER) AS line_no, line FROM (
    SELECT object_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos FROM (
      SELECT object_id,
             CASE WHEN c = '' THEN []::VARCHAR[]
                  ELSE regexp_split_to_array(regexp_replace(c, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') END AS parts
      FROM (SELECT DISTINCT object_id,
                   CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS c
            FROM object_texts WHERE content IS NOT NULL) t0) t1) t2)"""

LINES_FROM_COLUMN_SQL = f"WITH {_TEXT_LINES} SELECT object_id, line_no, line FROM text_lines"

UNION_INPUTS_SQL = f"""
WITH {_TEXT_LINES}
SELECT DISTINCT object_id, line_no, line FROM object_lines
UNION ALL
SELECT object_id, line_no, line FROM text_lines"""

TEXTS_ODD_PAIRS_SQL = f"""
WITH {_TEXT_LINES},
clean AS (SELECT object_id, line_no,
                 CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
          FROM text_lines), {_lenient_from('clean')}
SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1"""

COMBINED_ODD_PAIRS_SQL = f"""
WITH {_TEXT_LINES},
all_lines AS (SELECT DISTINCT object_id, line_no, line FROM object_lines
              UNION ALL SELECT object_id, line_no, line FROM text_lines),
clean AS (SELECT object_id, line_no,
                 CASE WHEN ends_with(l0, chr(13)) THEN left(l0, length(l0) - 1) ELSE l0 END AS line
          FROM (SELECT object_id, line_no,
                       CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l0
                FROM all_lines) t), {_lenient_from('clean')}
SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1"""

HOT_KEYS_TOP20_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')}
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, key) AS INTEGER) AS rank, key, n_lines
FROM (SELECT key, count(*) AS n_lines FROM lenient WHERE key IS NOT NULL GROUP BY key
      ORDER BY n_lines DESC, key LIMIT 20) t"""

OBJECT_LINE_PROFILE_SQL = r"""
WITH raw AS (SELECT DISTINCT object_id, line_no, line FROM object_lines),
c AS (SELECT object_id, line_no, ends_with(line, chr(13)) AS crlf,
             line_no = 1 AND starts_with(line, chr(65279)) AS bom,
             CASE WHEN ends_with(l0, chr(13)) THEN left(l0, length(l0) - 1) ELSE l0 END AS line
      FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l0
            FROM raw) t)
SELECT object_id, count(*) AS n_lines,
       count(*) FILTER (WHERE line = '') AS n_blank,
       count(*) FILTER (WHERE line <> '' AND NOT regexp_matches(line, '^[0-9,\t]')) AS n_header,
       count(*) FILTER (WHERE contains(line, ',')) AS n_comma,
       count(*) FILTER (WHERE NOT contains(line, ',') AND contains(line, chr(9))) AS n_tab,
       bool_or(crlf) AS has_crlf, bool_or(bom) AS has_bom,
       CAST(max(length(line)) AS INTEGER) AS max_chars
FROM c GROUP BY object_id"""

MID_FILE_HEADERS_SQL = rf"""
WITH {_CLEAN}
SELECT object_id, line_no, line FROM clean
WHERE line_no > 1 AND line <> '' AND NOT {_DATA}"""

EXTENSION_MISMATCH_SQL = rf"""
WITH {_CLEAN},
named AS (SELECT DISTINCT object_id, object_key,
                 regexp_extract(lower(object_key), '\.(csv|tsv)(\.gz)?$', 1) AS extension
          FROM store_objects),
counts AS (SELECT object_id,
                  count(*) FILTER (WHERE contains(line, ',')) AS n_comma,
                  count(*) FILTER (WHERE NOT contains(line, ',') AND contains(line, chr(9))) AS n_tab
           FROM clean WHERE {_DATA} GROUP BY object_id)
SELECT object_id, object_key, extension, n_comma, n_tab
FROM named JOIN counts USING (object_id)
WHERE (extension = 'csv' AND n_tab > n_comma) OR (extension = 'tsv' AND n_comma > n_tab)"""

DUPLICATE_DELIVERIES_SQL = """
SELECT object_id, line_no, count(*) AS copies, count(DISTINCT line) = 1 AS same_text
FROM object_lines GROUP BY object_id, line_no HAVING count(*) > 1"""

LISTING_DUPLICATES_SQL = """
SELECT object_id, count(*) AS n_listed,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM store_objects s2 WHERE s2.object_id = s.object_id)) = 1 AS consistent
FROM store_objects s GROUP BY object_id HAVING count(*) > 1"""

EMPTY_OBJECTS_SQL = """
SELECT DISTINCT object_id, bucket, object_key, size_bytes FROM store_objects
WHERE object_id NOT IN (SELECT object_id FROM object_lines)"""

SKIPPED_HIDDEN_OBJECTS_SQL = rf"""
SELECT o.object_id, o.bucket, o.object_key, coalesce(n.n_lines, 0) AS n_lines
FROM (SELECT DISTINCT object_id, bucket, object_key FROM store_objects
      WHERE regexp_matches(regexp_extract(object_key, '[^/]*$'), '^[_.]')) o
LEFT JOIN (SELECT object_id, count(DISTINCT line_no) AS n_lines FROM object_lines GROUP BY object_id) n
USING (object_id)"""

UNLISTED_LINE_OBJECTS_SQL = """
SELECT object_id, count(DISTINCT line_no) AS n_lines FROM object_lines
WHERE object_id NOT IN (SELECT object_id FROM store_objects) GROUP BY object_id"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT object_id, object_key, last_modified, arrived_at,
       CAST(floor(date_diff('microsecond', last_modified, arrived_at) / 1000000) AS BIGINT) AS lag_seconds
FROM store_objects WHERE arrived_at - last_modified > INTERVAL 1 DAY"""

ARRIVAL_VOLUME_HOURLY_SQL = """
WITH o AS (SELECT DISTINCT object_id, date_trunc('hour', arrived_at) AS hour FROM store_objects),
n AS (SELECT object_id, count(DISTINCT line_no) AS n_lines FROM object_lines GROUP BY object_id)
SELECT hour, count(*) AS n_objects, CAST(coalesce(sum(n_lines), 0) AS BIGINT) AS n_lines
FROM o LEFT JOIN n USING (object_id) GROUP BY hour"""

ODD_PAIRS_PER_FOLDER_SQL = rf"""
WITH {_CLEAN}, {_lenient_from('clean')},
f AS (SELECT DISTINCT object_id, bucket,
             CASE WHEN contains(object_key, '/') THEN regexp_extract(object_key, '^(.*)/[^/]*$', 1) ELSE '' END AS folder
      FROM store_objects WHERE {_VISIBLE})
SELECT bucket, folder, key, value FROM lenient JOIN f USING (object_id)
GROUP BY bucket, folder, key, value HAVING count(*) % 2 = 1"""


def odd_pairs_as_of_sql(cutoff: str) -> str:
    clean = _CLEAN.replace(
        "FROM object_lines) t0)",
        "FROM object_lines WHERE object_id IN "
        f"(SELECT object_id FROM store_objects WHERE arrived_at <= TIMESTAMP '{cutoff}')) t0)",
    )
    return f"""
WITH {clean}, {_lenient_from('clean')}
SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1"""


PARITY_CHANGELOG_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')},
d AS (SELECT DISTINCT object_id, CAST(arrived_at AS DATE) AS arrival_day FROM store_objects),
daily AS (SELECT arrival_day, key, value FROM lenient JOIN d USING (object_id)
          GROUP BY arrival_day, key, value HAVING count(*) % 2 = 1)
SELECT arrival_day, key, value,
       row_number() OVER (PARTITION BY key, value ORDER BY arrival_day) % 2 = 1 AS now_odd
FROM daily"""

PUBLISHED_CHANGES_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')},
d AS (SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1),
s AS (SELECT DISTINCT key, value FROM published_pairs)
SELECT d.key, d.value,
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.key IS NOT DISTINCT FROM d.key
                                         AND s.value IS NOT DISTINCT FROM d.value)
            THEN 'delete' ELSE 'insert' END AS action
FROM d"""

INCREMENTAL_MERGE_PUBLISHED_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')},
d AS (SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1),
s AS (SELECT DISTINCT key, value FROM published_pairs)
SELECT key, value FROM (SELECT * FROM s UNION ALL SELECT * FROM d) u
GROUP BY key, value HAVING count(*) = 1"""

STREAMING_REJECT_COUNTS_SQL = f"""
WITH {_CLEAN}, {_STRICT}
SELECT reason, count(*) AS n FROM strict WHERE reason IS NOT NULL GROUP BY reason"""

VALUE_HISTOGRAM_SQL = f"""
SELECT key, coalesce(map_from_entries(list(struct_pack(k := value, v := n)) FILTER (WHERE value IS NOT NULL)),
                     MAP {{}}::MAP(INTEGER, BIGINT)) AS histogram
FROM (SELECT key, value, count(*) AS n FROM {_KV} WHERE key IS NOT NULL GROUP BY key, value) t
GROUP BY key"""

MODE_ANSWER_DIFFERENCES_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')}, {_STRICT},
l AS (SELECT key, min(value) AS lenient_value FROM (
        SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1) t
      WHERE key IS NOT NULL GROUP BY key),
s AS (SELECT key, min(value) AS strict_value FROM (
        SELECT k AS key, v AS value FROM strict WHERE reason IS NULL GROUP BY k, v HAVING count(*) % 2 = 1) t
      GROUP BY key)
SELECT coalesce(l.key, s.key) AS key, l.lenient_value, s.strict_value
FROM l FULL OUTER JOIN s ON l.key = s.key
WHERE l.lenient_value IS DISTINCT FROM s.strict_value"""

_RUNS = rf"""
runs AS (
  SELECT DISTINCT run_id, bucket, input_prefix, output_path, recursive,
         lower(coalesce(mode, 'lenient')) AS mode_used, lower(coalesce(pick, 'all')) AS pick_used
  FROM prefix_runs),
pre AS (
  SELECT *, CASE WHEN mode_used NOT IN ('lenient', 'strict') OR pick_used NOT IN ('all', 'one') THEN 'invalid'
                 WHEN starts_with(output_path, input_prefix) THEN 'refused' END AS pre_status
  FROM runs),
sel AS (
  SELECT DISTINCT r.run_id, o.object_id
  FROM pre r JOIN store_objects o ON o.bucket = r.bucket
  WHERE r.pre_status IS NULL AND starts_with(o.object_key, r.input_prefix)
    AND NOT regexp_matches(regexp_extract(o.object_key, '[^/]*$'), '^[_.]')
    AND (r.recursive OR length(substr(o.object_key, length(r.input_prefix) + 1))
         - length(replace(substr(o.object_key, length(r.input_prefix) + 1), '/', '')) <= 1)),
{_CLEAN}, {_lenient_from('clean')}, {_STRICT},
per_run AS (
  SELECT sel.run_id,
         CASE WHEN r.mode_used = 'lenient' THEN l.key ELSE s.k END AS key,
         CASE WHEN r.mode_used = 'lenient' THEN l.value ELSE s.v END AS value,
         r.mode_used = 'strict' AND s.reason IS NOT NULL AS bad
  FROM sel JOIN pre r USING (run_id)
  JOIN lenient l ON l.object_id = sel.object_id
  JOIN strict s ON s.object_id = l.object_id AND s.line_no = l.line_no),
run_status AS (
  SELECT r.run_id,
         CASE WHEN r.pre_status IS NOT NULL THEN r.pre_status
              WHEN coalesce(n.n_objects, 0) = 0 THEN 'empty'
              WHEN coalesce(f.failed, false) THEN 'failed' ELSE 'ok' END AS status,
         r.mode_used, r.pick_used, coalesce(n.n_objects, 0) AS n_objects
  FROM pre r
  LEFT JOIN (SELECT run_id, count(*) AS n_objects FROM sel GROUP BY run_id) n USING (run_id)
  LEFT JOIN (SELECT run_id, bool_or(bad) AS failed FROM per_run GROUP BY run_id) f USING (run_id)),
odd AS (SELECT run_id, key, value FROM per_run GROUP BY run_id, key, value HAVING count(*) % 2 = 1),
answers AS (
  SELECT o.run_id, o.key, o.value FROM odd o JOIN run_status s USING (run_id)
  WHERE s.status = 'ok' AND s.pick_used = 'all'
  UNION ALL
  SELECT o.run_id, o.key, min(o.value) FROM odd o JOIN run_status s USING (run_id)
  WHERE s.status = 'ok' AND s.pick_used = 'one' GROUP BY o.run_id, o.key)"""

PREFIX_RUN_REQUESTS_SQL = f"""
WITH {_RUNS}
SELECT run_id, key, value FROM answers"""

# Of the runs that share an output folder, the last one's file is left.
RUN_REQUEST_OUTPUTS_SQL = f"""
WITH {_RUNS},
last AS (
  SELECT max_by(s.run_id, (p.requested_at, p.run_id)) AS run_id
  FROM run_status s JOIN (SELECT DISTINCT * FROM prefix_runs) p USING (run_id)
  WHERE s.status = 'ok' GROUP BY p.bucket, trim(p.output_path, '/'))
SELECT run_id, 'key' || chr(9) || 'value' AS line FROM last
UNION ALL
SELECT run_id, coalesce(CAST(key AS VARCHAR), '') || chr(9) || coalesce(CAST(value AS VARCHAR), '')
FROM answers JOIN last USING (run_id)"""

PREFIX_RUN_STATUS_SQL = f"""
WITH {_RUNS}
SELECT s.run_id, s.status, s.mode_used, s.pick_used,
       CAST(CASE WHEN s.status IN ('invalid', 'refused') THEN 0 ELSE s.n_objects END AS BIGINT) AS n_objects,
       CAST(CASE WHEN s.status = 'ok' THEN coalesce(a.n_rows, 0) ELSE 0 END AS BIGINT) AS n_rows
FROM run_status s LEFT JOIN (SELECT run_id, count(*) AS n_rows FROM answers GROUP BY run_id) a USING (run_id)"""

# The lines of both feeds, cleaned in the same way.
_CLEAN_BOTH = _CLEAN.replace(
    "FROM object_lines",
    "FROM (SELECT object_id, line_no, line FROM object_lines UNION ALL SELECT object_id, line_no, line FROM feed_lines) b",
)

ODD_PAIRS_WITHOUT_REUPLOADS_SQL = f"""
WITH {_CLEAN_BOTH},
files AS (SELECT object_id, list((line_no, line) ORDER BY line_no) AS content FROM clean GROUP BY object_id),
firsts AS (SELECT min(object_id) AS object_id FROM files GROUP BY content),
kept AS (SELECT * FROM clean WHERE object_id IN (SELECT object_id FROM firsts)), {_lenient_from('kept')}
SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1"""

ODD_VALUE_SOURCES_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')},
odd AS (
  SELECT key, value, count(*) OVER (PARTITION BY key) AS n_values FROM (
    SELECT key, value FROM lenient WHERE key IS NOT NULL AND value IS NOT NULL
    GROUP BY key, value HAVING count(*) % 2 = 1) t)
SELECT l.key, l.value, l.object_id, any_value(o.object_key) AS object_key, count(*) AS n_lines
FROM lenient l JOIN odd ON l.key = odd.key AND l.value = odd.value AND odd.n_values > 1
LEFT JOIN (SELECT DISTINCT object_id, object_key FROM store_objects) o ON o.object_id = l.object_id
GROUP BY l.key, l.value, l.object_id HAVING count(*) % 2 = 1"""

STRICT_WITHOUT_BROKEN_FILES_SQL = f"""
WITH {_CLEAN_BOTH}, {_STRICT}
SELECT key, min(value) AS value FROM (
  SELECT k AS key, v AS value FROM strict
  WHERE object_id NOT IN (SELECT object_id FROM strict WHERE reason IS NOT NULL)
  GROUP BY k, v HAVING count(*) % 2 = 1) t
GROUP BY key"""

STRICT_CLEAN_PREFIX_SQL = f"""
WITH {_CLEAN.replace("FROM object_lines", "FROM feed_lines")}, {_STRICT},
chosen AS (
  SELECT DISTINCT object_id FROM feed_objects
  WHERE bucket = 'landing' AND starts_with(object_key, 'feeds/checked/')
    AND NOT regexp_matches(object_key, '(^|/)[_.][^/]*$'))
SELECT key, min(value) AS value FROM (
  SELECT k AS key, v AS value FROM strict WHERE object_id IN (SELECT object_id FROM chosen)
  GROUP BY k, v HAVING count(*) % 2 = 1) t
GROUP BY key"""

_BOTH_OBJECTS = """
listed AS (
  SELECT DISTINCT object_id, bucket, object_key, last_modified, arrived_at FROM (
    SELECT * FROM store_objects UNION ALL BY NAME SELECT * FROM feed_objects) b)"""

DELIVERY_BURSTS_SQL = rf"""
WITH {_BOTH_OBJECTS},
n AS (SELECT object_id, count(DISTINCT line_no) AS n_lines
      FROM (SELECT object_id, line_no FROM object_lines UNION ALL SELECT object_id, line_no FROM feed_lines) b GROUP BY object_id),
o AS (SELECT *, CASE WHEN contains(object_key, '/') THEN regexp_extract(object_key, '^(.*)/[^/]*$', 1) ELSE '' END AS folder
      FROM listed WHERE {_VISIBLE}),
marked AS (SELECT *, arrived_at - lag(arrived_at) OVER (PARTITION BY bucket, folder ORDER BY arrived_at) > INTERVAL 6 HOURS AS starts FROM o),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY bucket, folder ORDER BY arrived_at) AS delivery FROM marked)
SELECT bucket, folder, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS n_objects,
       CAST(coalesce(sum(n_lines), 0) AS BIGINT) AS n_lines
FROM numbered LEFT JOIN n USING (object_id) GROUP BY bucket, folder, delivery"""

# Every object once for each folder above it; all counts are then taken anew for each folder.
PREFIX_READINESS_SQL = rf"""
WITH {_BOTH_OBJECTS}, {_CLEAN_BOTH}, {_STRICT},
places AS (
  SELECT object_id, bucket, unnest([left(object_key, CAST(i AS BIGINT)) FOR i IN range(0, length(object_key) + 1)
                                    IF i = 0 OR substr(object_key, CAST(i AS BIGINT), 1) = '/']) AS folder
  FROM listed WHERE {_VISIBLE}),
objects AS (SELECT bucket, folder, count(*) AS n_objects FROM places GROUP BY ALL),
bad AS (SELECT bucket, folder, count(*) AS n_malformed FROM places JOIN strict USING (object_id) WHERE reason IS NOT NULL GROUP BY ALL),
pairs AS (SELECT bucket, folder, k, v, count(*) % 2 AS odd FROM places JOIN strict USING (object_id) WHERE reason IS NULL GROUP BY bucket, folder, k, v),
keys AS (SELECT bucket, folder, k, sum(odd) AS n FROM pairs GROUP BY bucket, folder, k),
kinds AS (SELECT bucket, folder, count(*) FILTER (WHERE n = 0) AS n_none, count(*) FILTER (WHERE n = 1) AS n_one,
                 count(*) FILTER (WHERE n > 1) AS n_several FROM keys GROUP BY bucket, folder)
SELECT bucket, folder, n_objects, coalesce(n_malformed, 0), coalesce(n_none, 0), coalesce(n_one, 0), coalesce(n_several, 0)
FROM objects LEFT JOIN bad USING (bucket, folder) LEFT JOIN kinds USING (bucket, folder)"""

# Counts the odd values of each key anew without each object that holds it.
HOLD_BACK_EFFECTS_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')},
held AS (SELECT object_id, key, value, count(*) AS n FROM lenient WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
totals AS (SELECT key, value, sum(n) AS n FROM held GROUP BY ALL),
now AS (SELECT key, count(*) FILTER (WHERE n % 2 = 1) AS n_odd FROM totals GROUP BY key),
without AS (
  SELECT o.object_id, o.key, count(*) FILTER (WHERE (t.n - coalesce(h.n, 0)) % 2 = 1) AS n_odd, sum(t.n - coalesce(h.n, 0)) AS n_left
  FROM (SELECT DISTINCT object_id, key FROM held) o JOIN totals t ON t.key = o.key
  LEFT JOIN held h ON h.object_id = o.object_id AND h.key = t.key AND h.value = t.value GROUP BY ALL)
SELECT object_id, count(*) FILTER (WHERE now.n_odd <> 1 AND without.n_odd = 1) AS n_repaired,
       count(*) FILTER (WHERE now.n_odd = 1 AND without.n_odd <> 1 AND n_left > 0) AS n_spoiled
FROM (SELECT DISTINCT object_id FROM object_lines) a LEFT JOIN without USING (object_id) LEFT JOIN now USING (key)
GROUP BY object_id"""

# Counts every pair anew on every arrival day.
ODD_VALUE_HISTORY_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')},
d AS (SELECT DISTINCT object_id, CAST(arrived_at AS DATE) AS day FROM store_objects),
daily AS (SELECT key, value, day, count(*) AS n FROM lenient JOIN d USING (object_id)
          WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
answers AS (
  SELECT key, day, min(value) FILTER (WHERE total % 2 = 1) AS value FROM (
    SELECT p.key, p.value, days.day, sum(n) OVER (PARTITION BY p.key, p.value ORDER BY days.day) AS total
    FROM (SELECT DISTINCT key, value FROM daily) p CROSS JOIN (SELECT DISTINCT day FROM d) days
    LEFT JOIN daily ON daily.key = p.key AND daily.value = p.value AND daily.day = days.day) t
  GROUP BY key, day),
changes AS (SELECT * FROM answers QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY key ORDER BY day)),
periods AS (SELECT key, value, day AS valid_from, lead(day) OVER (PARTITION BY key ORDER BY day) AS valid_to FROM changes)
SELECT * FROM periods WHERE value IS NOT NULL"""

# Compares all pairs of files that share a line.
ODD_PAIRS_LATEST_REVISIONS_SQL = f"""
WITH {_BOTH_OBJECTS}, {_CLEAN_BOTH},
sets AS (SELECT DISTINCT object_id, last_modified, line FROM clean JOIN listed USING (object_id) WHERE {_DATA}),
sizes AS (SELECT object_id, count(*) AS n FROM sets GROUP BY object_id),
common AS (SELECT a.object_id AS old, b.object_id AS new, count(*) AS n FROM sets a JOIN sets b ON a.line = b.line
           AND (b.last_modified > a.last_modified OR (b.last_modified = a.last_modified AND b.object_id > a.object_id)) GROUP BY ALL),
superseded AS (SELECT old FROM common JOIN sizes x ON x.object_id = old JOIN sizes y ON y.object_id = new
               WHERE 10 * common.n >= 8 * (x.n + y.n - common.n)),
kept AS (SELECT * FROM clean WHERE object_id NOT IN (SELECT old FROM superseded)), {_lenient_from('kept')}
SELECT key, value FROM lenient GROUP BY key, value HAVING count(*) % 2 = 1"""

CLOSED_DAY_ODD_PAIRS_SQL = f"""
WITH {_CLEAN}, {_lenient_from('clean')},
d AS (SELECT DISTINCT object_id, CAST(last_modified AS DATE) AS day FROM store_objects
      WHERE arrived_at < CAST(last_modified AS DATE) + INTERVAL 3 DAYS)
SELECT day, key, value FROM lenient JOIN d USING (object_id) GROUP BY day, key, value HAVING count(*) % 2 = 1"""
