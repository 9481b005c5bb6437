"""Jobs over a landing folder, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name (see
:mod:`oddpairs.sources.landing`).  Every job reads whole tables and returns a
DataFrame; jobs that publish files write them under the session's checkpoint
folder (a shared file system on a cluster) unless given an ``output_root``.

Line-level jobs work on cleaned lines: one leading byte-order mark and one
trailing carriage return removed, and one row per (object_id, line_no).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddpairs.functions import integers as I
from oddpairs.functions import text as T
from oddpairs.operators import lines as L
from oddpairs.operators import parity as Q
from oddpairs.operators import parse as P
from oddpairs.plans import compare as CO
from oddpairs.plans import deliveries as D
from oddpairs.plans import entry_points as E
from oddpairs.operators import reports as R
from oddpairs.operators import stats as S
from oddpairs.plans import history as H
from oddpairs.plans import jobs as J
from oddpairs.plans import publish as PU
from oddpairs.plans import quarantine as QU
from oddpairs.plans import revisions as RE
from oddpairs.plans import runs as RU
from oddpairs.plans import uploads as U
from oddpairs.session import scratch_dir
from oddpairs.sinks import tsv
from oddpairs.sources import landing as src
from oddpairs.sources.lines import distinct_lines, lines_from_column as split_texts, union_inputs as union_lines
from oddpairs.sources.listing import lines_of, select_objects

# Bucket, prefix and output folder used when a job is run without its own.
DEFAULT_BUCKET = "landing"
DEFAULT_PREFIX = "batch/"
DEFAULT_OUTPUT = "results/odd_pairs"


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (object_id, line_no) with the line cleaned."""
    return distinct_lines(L.clean_lines(src.object_lines(spark, tables_dir)))


def per_line(spark: SparkSession, tables_dir: str, op) -> DataFrame:
    """Apply a row-local operator to cleaned lines, then keep one row per line id.

    Filters run before the de-duplicating shuffle, so it moves only the rows kept.
    """
    return distinct_lines(op(L.clean_lines(src.object_lines(spark, tables_dir))))


# --- scans -----------------------------------------------------------------


def scan_prefix_lines(
    spark: SparkSession, tables_dir: str, bucket: str = DEFAULT_BUCKET, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Lines of the objects a one-level prefix scan reads, headers included, unchanged."""
    objects = select_objects(src.store_objects(spark, tables_dir), bucket, prefix, recursive=False)
    return distinct_lines(lines_of(src.object_lines(spark, tables_dir), objects))


def scan_recursive_lines(
    spark: SparkSession, tables_dir: str, bucket: str = DEFAULT_BUCKET, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Lines of every object under the prefix at any depth, headers included, unchanged."""
    objects = select_objects(src.store_objects(spark, tables_dir), bucket, prefix, recursive=True)
    return distinct_lines(lines_of(src.object_lines(spark, tables_dir), objects))


def lines_from_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-text uploads split into one row per line."""
    return split_texts(src.object_texts(spark, tables_dir))


def union_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-object lines and whole-text upload lines as one line table, duplicates kept."""
    return union_lines(
        distinct_lines(src.object_lines(spark, tables_dir)),
        split_texts(src.object_texts(spark, tables_dir)),
    )


# --- line transforms ---------------------------------------------------------


def keep_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines that start with an ASCII digit, a comma or a tab (headers dropped)."""
    return per_line(spark, tables_dir, L.keep_data_lines)


def keep_digit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with an empty key filled as 0, kept when they then start with a digit."""
    return per_line(spark, tables_dir, L.keep_digit_lines)


def fill_empty_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with a trailing comma or tab rewritten as ',0'."""
    return per_line(spark, tables_dir, L.fill_empty_value)


def fill_empty_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with a leading comma or tab rewritten as '0,'."""
    return per_line(spark, tables_dir, L.fill_empty_key)


def fill_empty_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines zero-filled on the value side, then on the key side."""
    return per_line(spark, tables_dir, L.fill_empty_fields)


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines split at every comma and tab, with the number of fields."""
    return per_line(spark, tables_dir, L.split_fields)


def detect_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines labelled with their delimiter: comma, else tab, else NULL."""
    return per_line(spark, tables_dir, L.detect_delimiter)


def int_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First field of each line and its strict integer (blank is 0, unreadable NULL)."""
    lines = cleaned_lines(spark, tables_dir)
    field = T.first_field("line")
    return lines.select(
        "object_id", "line_no", field.alias("field"), I.strict_int(field).alias("int_value")
    )


# --- parsing -------------------------------------------------------------------


def parse_pairs_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines parsed leniently into (object_id, line_no, key, value)."""
    return J.lenient_pairs(src.object_lines(spark, tables_dir))


def parse_pairs_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines parsed strictly; a malformed data line fails the job, naming it."""
    return J.strict_pairs(src.object_lines(spark, tables_dir))


def rejected_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines strict parsing rejects, with the first failed check as reason."""
    return per_line(spark, tables_dir, P.rejected_lines)


# --- parity over raw lines -------------------------------------------------------


def odd_occurrences_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: every (key, value) with an odd count over all lines, parsed leniently."""
    return J.odd_occurrences_all(src.object_lines(spark, tables_dir))


def odd_occurrences_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest odd-count value per key, parsed strictly; a malformed data line fails the job."""
    return J.odd_occurrences_one(src.object_lines(spark, tables_dir))


def signed_key_odd_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the flagship, with lines starting with a signed number read as data."""
    return J.odd_occurrences_all(src.object_lines(spark, tables_dir), signed_keys=True)


def texts_odd_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odd-count pairs over whole-text uploads, parsed leniently."""
    return J.odd_occurrences_all(split_texts(src.object_texts(spark, tables_dir)), bom=False)


def combined_odd_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odd-count pairs over stored-object lines and whole-text uploads counted together.

    The two sources have disjoint object ids, so their union goes straight to
    the flagship job, which removes re-delivered lines once, after parsing.
    """
    lines = union_lines(src.object_lines(spark, tables_dir), split_texts(src.object_texts(spark, tables_dir)))
    return J.odd_occurrences_all(lines)


# --- typed pair table --------------------------------------------------------------


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per distinct (key, value) of the typed pair table, NULL a group."""
    return Q.pair_counts(src.kv_pairs(spark, tables_dir))


def odd_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (key, value) of the typed pair table with an odd number of rows."""
    return Q.odd_pairs(src.kv_pairs(spark, tables_dir))


def values_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All non-NULL values of each key, ascending, repeats included."""
    return Q.values_by_key(src.kv_pairs(spark, tables_dir))


def value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, a map from each non-NULL value to its number of rows."""
    return Q.value_histogram(src.kv_pairs(spark, tables_dir))


def odd_value_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, its smallest odd-count value, or NULL when none."""
    return Q.odd_value_per_key(src.kv_pairs(spark, tables_dir))


def resolved_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with an odd-count value and their smallest such value."""
    return Q.resolved_keys(src.kv_pairs(spark, tables_dir))


def xor_shortcut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key with an odd number of rows, the XOR of its values."""
    return Q.xor_shortcut(src.kv_pairs(spark, tables_dir))


def contract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: rows, distinct values, odd-count values and whether exactly one is odd."""
    return Q.contract_audit(src.kv_pairs(spark, tables_dir))


def line_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the raw lines without exactly one odd-count value, with their odd values."""
    return Q.contract_violations(J.lenient_pairs(src.object_lines(spark, tables_dir)))


# --- writers ---------------------------------------------------------------------


def write_single_tsv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Pair counts of the typed pair table written as one headed TSV, read back."""
    output = output or scratch_dir(spark, "pair_counts_tsv")
    tsv.write_single_tsv(Q.pair_counts(src.kv_pairs(spark, tables_dir)), output)
    return tsv.read_tsv(spark, output, tsv.COUNT_SCHEMA)


def write_pairs_tsv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Resolved keys of the typed pair table written as one headed key/value TSV, read back."""
    output = output or scratch_dir(spark, "resolved_keys_tsv")
    tsv.write_pairs_tsv(Q.resolved_keys(src.kv_pairs(spark, tables_dir)), output)
    return tsv.read_tsv(spark, output, tsv.PAIR_SCHEMA)


def files_to_tsv(
    spark: SparkSession,
    tables_dir: str,
    bucket: str = DEFAULT_BUCKET,
    prefix: str = DEFAULT_PREFIX,
    output: str = DEFAULT_OUTPUT,
    output_root: str | None = None,
    recursive: bool = False,
    mode: str | None = J.LENIENT,
    pick: str | None = J.ALL,
) -> DataFrame:
    """The entry point on landing tables; see :func:`oddpairs.plans.entry_points.files_to_tsv`."""
    return E.files_to_tsv(
        src.store_objects(spark, tables_dir),
        src.object_lines(spark, tables_dir),
        bucket, prefix, output,
        output_root or scratch_dir(spark, "files_to_tsv"),
        recursive, mode, pick,
    )


def strict_files_to_tsv(
    spark: SparkSession,
    tables_dir: str,
    bucket: str = DEFAULT_BUCKET,
    prefix: str = DEFAULT_PREFIX,
    output: str = DEFAULT_OUTPUT,
    output_root: str | None = None,
) -> DataFrame:
    """The strict entry point on landing tables: recursive, strict, smallest odd value per key."""
    return E.strict_files_to_tsv(
        src.store_objects(spark, tables_dir),
        src.object_lines(spark, tables_dir),
        bucket, prefix, output,
        output_root or scratch_dir(spark, "strict_files_to_tsv"),
    )



def strict_clean_prefix(
    spark: SparkSession,
    tables_dir: str,
    bucket: str = DEFAULT_BUCKET,
    prefix: str = "feeds/checked/",
    output: str = "results/checked",
    output_root: str | None = None,
) -> DataFrame:
    """The strict entry point on the checked part of the second feed, which should hold no malformed line."""
    return E.strict_files_to_tsv(
        src.feed_objects(spark, tables_dir),
        src.feed_lines(spark, tables_dir),
        bucket, prefix, output,
        output_root or scratch_dir(spark, "strict_clean_prefix"),
    )


# --- files as units ---------------------------------------------------------------


def lines_of_both_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all stored objects, of the landing area and the second feed."""
    columns = ["object_id", "line_no", "line"]
    return src.object_lines(spark, tables_dir).select(*columns).union(src.feed_lines(spark, tables_dir).select(*columns))


def listing_of_both_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed objects of the landing area and the second feed."""
    columns = ["object_id", "bucket", "object_key", "last_modified", "arrived_at"]
    return src.store_objects(spark, tables_dir).select(*columns).union(src.feed_objects(spark, tables_dir).select(*columns))


def odd_pairs_without_reuploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odd-count pairs of both feeds, where a file uploaded again under another name counts once."""
    return U.odd_pairs_without_reuploads(lines_of_both_feeds(spark, tables_dir))


def odd_value_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files behind each key that has several odd-count values."""
    return U.odd_value_sources(src.object_lines(spark, tables_dir), src.store_objects(spark, tables_dir))


def strict_without_broken_files(spark: SparkSession, tables_dir: str, broken_path: str | None = None) -> DataFrame:
    """The strict answer of both feeds without the files that hold a malformed line; those are listed apart."""
    path = broken_path or scratch_dir(spark, "broken-files")
    return U.strict_without_broken_files(lines_of_both_feeds(spark, tables_dir), path)


def odd_pairs_latest_revisions(spark: SparkSession, tables_dir: str, superseded_path: str | None = None) -> DataFrame:
    """Odd-count pairs of both feeds, where a corrected file replaces the one it corrects; those are listed apart."""
    path = superseded_path or scratch_dir(spark, "superseded-files")
    return RE.odd_pairs_latest_revisions(listing_of_both_feeds(spark, tables_dir), lines_of_both_feeds(spark, tables_dir), path)


def hold_back_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the keys that would start or stop having exactly one odd-count value without it."""
    return U.hold_back_effects(src.object_lines(spark, tables_dir))


def delivery_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deliveries of each folder of both feeds, separated by more than six quiet hours."""
    return D.delivery_bursts(listing_of_both_feeds(spark, tables_dir), lines_of_both_feeds(spark, tables_dir))


def prefix_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every folder of both feeds, at every depth, its malformed lines and its keys by number of odd values."""
    return D.prefix_readiness(listing_of_both_feeds(spark, tables_dir), lines_of_both_feeds(spark, tables_dir))


# --- line and object reports ------------------------------------------------------


def object_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: blank, header, comma and tab lines, CR endings, mark, longest line."""
    return R.object_line_profile(src.object_lines(spark, tables_dir))


def mid_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-like lines after line 1, a sign of concatenated files."""
    return per_line(spark, tables_dir, R.mid_file_headers)


def reject_summary_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: lines by outcome (header, parsed, each rejection reason)."""
    return R.reject_summary_by_object(src.object_lines(spark, tables_dir))


def extension_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose .csv/.tsv name disagrees with the delimiter their data lines use."""
    return R.extension_mismatch(src.store_objects(spark, tables_dir), src.object_lines(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids delivered more than once, with copies and whether their texts agree."""
    return R.duplicate_deliveries(src.object_lines(spark, tables_dir))


def listing_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects listed more than once, and whether the listed rows agree."""
    return R.listing_duplicates(src.store_objects(spark, tables_dir))


def empty_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects with no line at all."""
    return R.empty_objects(src.store_objects(spark, tables_dir), src.object_lines(spark, tables_dir))


def skipped_hidden_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects a prefix scan skips (base name starting with '_' or '.'), with line counts."""
    return R.skipped_hidden_objects(
        src.store_objects(spark, tables_dir), src.object_lines(spark, tables_dir)
    )


def unlisted_line_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object ids with lines but missing from the listing."""
    return R.unlisted_line_objects(
        src.store_objects(spark, tables_dir), src.object_lines(spark, tables_dir)
    )


def null_pair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch: rows and rows with an unparsed key, value or both."""
    return R.null_pair_report(src.kv_pairs(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, lag_seconds: int = 86400) -> DataFrame:
    """Objects that became visible more than ``lag_seconds`` after they were written."""
    return R.late_arrivals(src.store_objects(spark, tables_dir), lag_seconds)


def arrival_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and lines that became visible in each hour."""
    return R.arrival_volume_hourly(
        src.store_objects(spark, tables_dir), src.object_lines(spark, tables_dir)
    )


def parse_mode_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines on which lenient and strict parsing disagree."""
    return per_line(spark, tables_dir, R.parse_mode_differences)


# --- statistics ---------------------------------------------------------------------


def hot_keys_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 keys with most data lines (lenient parse, NULL keys left out)."""
    return S.top_keys(J.lenient_pairs(src.object_lines(spark, tables_dir)), 20)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys and distinct pairs of the typed pair table."""
    return S.approx_distinct_keys(src.kv_pairs(spark, tables_dir))


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of the typed pair rows, with their shares."""
    return S.approx_heavy_keys(src.kv_pairs(spark, tables_dir))


def object_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lines per object, exact maximum."""
    return S.object_size_quantiles(src.object_lines(spark, tables_dir))


def sample_lines(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """A repeatable Bernoulli sample of the distinct lines."""
    return S.sample_lines(src.object_lines(spark, tables_dir), fraction, seed)


# --- subsets and history ---------------------------------------------------------------

# Cutoff of the example as-of run: objects that had arrived by the start of December.
DEFAULT_CUTOFF = datetime(2026, 12, 1)


def odd_pairs_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odd-count pairs of each (bucket, folder), each folder counted on its own."""
    return H.odd_pairs_per_folder(src.store_objects(spark, tables_dir), src.object_lines(spark, tables_dir))


def odd_pairs_as_of(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Odd-count pairs over the objects that had arrived by ``cutoff``."""
    return H.odd_pairs_as_of(
        src.store_objects(spark, tables_dir), src.object_lines(spark, tables_dir), cutoff
    )


def parity_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, the pairs whose parity changed and whether they are now odd."""
    return H.parity_changelog(src.store_objects(spark, tables_dir), src.object_lines(spark, tables_dir))


def odd_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each key had the same answer, by arrival day."""
    return H.odd_value_history(src.store_objects(spark, tables_dir), src.object_lines(spark, tables_dir))


def kv_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each load batch: rows so far and pairs with an odd count so far."""
    return H.kv_batch_replay(src.kv_pairs(spark, tables_dir))


# --- quarantine, publishing and run requests ------------------------------------------------


def quarantine_parse(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed pairs of well-formed lines; malformed ones are written to the quarantine beside them."""
    output = output or scratch_dir(spark, "quarantine_parse")
    return QU.quarantine_parse(src.object_lines(spark, tables_dir), output)


def odd_occurrences_quarantined(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Smallest odd value per key over well-formed lines; malformed ones are written to a quarantine."""
    output = output or scratch_dir(spark, "odd_occurrences_quarantined")
    return QU.odd_occurrences_quarantined(src.object_lines(spark, tables_dir), output)


def incremental_merge_published(
    spark: SparkSession, tables_dir: str, table_root: str | None = None
) -> DataFrame:
    """Merge all not yet merged lines into the published table kept under ``table_root``."""
    table_root = table_root or scratch_dir(spark, "published")
    return PU.merge_published(
        src.published_pairs(spark, tables_dir), src.object_lines(spark, tables_dir), table_root
    )


def published_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert and delete actions that merge the new odd pairs into the published table."""
    return PU.published_changes(
        src.published_pairs(spark, tables_dir), J.lenient_pairs(src.object_lines(spark, tables_dir))
    )


def _run_requests(spark: SparkSession, tables_dir: str, output_root: str | None):
    return RU.run_requests(
        src.prefix_runs(spark, tables_dir),
        src.store_objects(spark, tables_dir),
        src.object_lines(spark, tables_dir),
        output_root or scratch_dir(spark, "prefix_runs"),
    )


def prefix_run_requests(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run every request; the pairs each successful run wrote, by run_id."""
    return _run_requests(spark, tables_dir, output_root).answers


def prefix_run_status(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run every request; one status row per run."""
    return _run_requests(spark, tables_dir, output_root).status


def run_request_outputs(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run every request, then read the files in the output folders back line by line."""
    return RU.written_lines(spark, _run_requests(spark, tables_dir, output_root).written)


def mode_answer_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose smallest odd value differs between lenient and quarantined strict parsing."""
    return CO.mode_answer_differences(src.object_lines(spark, tables_dir))
