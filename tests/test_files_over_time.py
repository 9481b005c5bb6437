"""Deliveries, readiness, revisions and held-back files, with answers worked out by hand on files made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta
from oddpairs.plans import history as H
from oddpairs.plans import revisions as RE
from oddpairs.plans import uploads as U

START = datetime(2026, 5, 1, 20)


def listing(spark, rows):
    """Objects given as id, key and hours after the start."""
    full = [(i, "b", key, START + timedelta(hours=h), START + timedelta(hours=h)) for i, key, h in rows]
    return spark.createDataFrame(full, "object_id bigint, bucket string, object_key string, last_modified timestamp, arrived_at timestamp")


def line_table(spark, files):
    rows = [(i, n, line) for i, lines in files.items() for n, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "object_id bigint, line_no int, line string")


def test_effects_of_holding_back_one_file(spark):
    lines = line_table(spark, {
        1: ["1,5", "2,6", "3,9"],
        2: ["1,7", "2,6", "2,8"],  # key 1 has two odd values with it, and one without it
        3: ["4,1", "4,1", "3,x"],  # an even number of each pair
        4: ["only a header"],
    })
    # Key 2 has one odd value, 8.  Without file 1 it has two; without file 2 it has one again, 6.  Key 3 is gone without file 1.
    assert sorted(map(tuple, U.hold_back_effects(lines.union(lines)).collect())) == [(1, 1, 1), (2, 1, 0), (3, 0, 0), (4, 0, 0)]


def test_history_of_a_key(spark):
    files = listing(spark, [(1, "a", 0), (2, "b", 1), (3, "c", 24), (4, "d", 48), (5, "e", 96)])
    lines = line_table(spark, {1: ["1,5", "2,2"], 2: ["2,2"], 3: ["1,3", "2,2"], 4: ["1,3", "2,2"], 5: ["1,5"], 9: ["1,1"]})
    day = [date(2026, 5, n) for n in range(1, 6)]
    # Key 1: 5, then 3, 5 again, and none from the fifth day on.  Key 2 has 2 on the second day only.
    assert sorted(map(tuple, H.odd_value_history(files, lines).collect())) == [
        (1, 3, day[1], day[2]), (1, 5, day[0], day[1]), (1, 5, day[2], day[4]), (2, 2, day[1], day[2]),
    ]


def counted_reads(lines, folder):
    """``lines`` in one task, and a function that tells how often they were read."""
    os.makedirs(folder)

    def note(batches):
        with tempfile.NamedTemporaryFile(dir=folder, delete=False):
            yield from batches

    return lines.coalesce(1).mapInArrow(note, lines.schema), lambda: len(os.listdir(folder))


def test_sources_of_odd_values_read_the_lines_once(spark, tmp_dir):
    lines, reads = counted_reads(line_table(spark, {1: ["1,2", "1,3", "2,2"], 2: ["1,4", "1,4"]}), f"{tmp_dir}/reads")
    found = U.odd_value_sources(lines, listing(spark, [(1, "a", 0), (2, "b", 0)]))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, "a", 1), (1, 3, 1, "a", 1)]
    assert reads() == 1


def test_revisions_are_found_by_reading_the_lines_once(spark, tmp_dir):
    lines, reads = counted_reads(line_table(spark, {1: list("12345"), 2: list("123456"), 3: list("78")}), f"{tmp_dir}/reads")
    found = RE.superseded_files(listing(spark, [(1, "a", 0), (2, "b", 1), (3, "c", 2)]), lines)
    assert [r[0] for r in found.collect()] == [1]
    assert reads() == 1


def superseded(spark, files, contents):
    return sorted(r[0] for r in RE.superseded_files(listing(spark, files), line_table(spark, contents)).collect())


def test_a_corrected_file_replaces_the_first_version(spark, tmp_dir):
    body = [f"{n},1" for n in range(9)]
    contents = {1: ["h", *body], 2: ["\ufeffother\r", *[f"{x}\r" for x in body], "20,1"], 3: [*body[:6], "30,1"], 4: ["40,1"], 9: body}
    # Nine of ten lines are shared by 1 and 2, and six of ten by 1 and 3; file 9 isn't listed.
    files = [(1, "a", 0), (2, "z", 5), (3, "c", 9), (4, "d", 1)]
    assert superseded(spark, files, contents) == [1]
    path = os.path.join(tmp_dir, "superseded")
    found = RE.odd_pairs_latest_revisions(listing(spark, files), line_table(spark, contents), path)
    # Files 2 and 9 cancel each other's first nine lines.
    assert sorted(map(tuple, found.collect())) == sorted([(20, 1), (30, 1), (40, 1), *[(n, 1) for n in range(6)]])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1,)]


def test_revisions_at_the_limit_in_chains_and_at_equal_times(spark):
    body = [f"{n},1" for n in range(8)]
    exact = {1: [*body, "50,1"], 2: [*body, "60,1"]}  # 8 of 10
    assert superseded(spark, [(1, "a", 3), (2, "b", 3)], exact) == [1]
    assert superseded(spark, [(1, "a", 4), (2, "b", 3)], exact) == [2]
    below = {1: [*body, "50,1"], 2: [*body, "60,1", "61,1"]}  # 8 of 11
    assert superseded(spark, [(1, "a", 3), (2, "b", 3)], below) == []
    # Each version is near the next one only, and 4 repeats 1 in another order.
    chain = {n: [f"{k},1" for k in range(n, n + 10)] for n in (1, 2, 3)} | {4: [f"{k},1" for k in range(10, 0, -1)]}
    assert superseded(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "d", 0)], chain) == [1, 2, 4]
    assert superseded(spark, [(1, "a", 1)], {1: ["h"], 2: ["h"]}) == []


def test_revisions_equal_all_pairs_compared(spark):
    import random

    pick = random.Random(4)
    bases = [[f"{pick.randrange(300)},{b}" for _ in range(pick.choice([1, 3, 12, 60]))] for b in range(12)]
    contents = {}
    for i in range(150):
        lines = set(pick.choice(bases))
        changed = {f"{pick.randrange(5)},{pick.randrange(9)}" for _ in range(len(lines) // pick.choice([4, 8, 20]))}
        contents[i] = sorted(lines - set(pick.sample(sorted(lines), len(changed))) | changed)
    files = [(i, f"f{i}", pick.randrange(40)) for i in contents]
    when = {i: (h, i) for i, _, h in files}
    sets = {i: set(x) for i, x in contents.items()}
    expected = [i for i, a in sets.items() if any(when[j] > when[i] and 10 * len(a & b) >= 8 * len(a | b) for j, b in sets.items())]
    assert 20 < len(expected) < 150
    assert superseded(spark, files, contents) == expected
