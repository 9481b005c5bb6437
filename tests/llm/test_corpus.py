"""Corpus operators against plain statements of what they return, on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddpairs.llm import byte_bpe, chunks, components, language, near_copies, near_vectors, packing, private, quality, shards, token_counts, urls

FOLDER = os.environ["TOKENIZER_DIR"]
BASE = "the cat sat on the mat and looked at every bird that flew over the old garden wall near the river bank today".split()
# Made-up texts: null, empty, white space only, short, repeated, near copies, odd characters, special strings, long.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two",
    "One  TWO",
    " ".join(BASE * 3),
    " ".join(BASE * 3),
    " ".join([*BASE * 3, "indeed"]),
    " ".join(reversed(BASE)),
    "a\u3000b \x1c c\x01 d\u00a0 e  <|endoftext|> f \U0001f600é e\u0301 H\u0331 ΑΣ İ",
    "line one is here\nline one is here\nline two\n\nline one is here",
    "#*$ %&| <> x",
    "Die Straße ist für alle da. ¿Qué tal? L'été est là!",
    "word. " * 30_000,
    "x" * 9_000,
]
EXTRA = "doc_id long, text string, n_tokens string, size string, kept string, id string, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "a", "b", "c", "d", "e") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], EXTRA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], EXTRA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, nothing):
    for row in quality.judge_documents(docs).collect():
        text = TEXTS[row["doc_id"]] or ""
        found = words(text)
        windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        repeated = {i + k for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        assert row["n_words"] == len(found) and row["word_chars"] == sum(map(len, found))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
        assert not (row["base_failed"] and row["kept"])
    assert quality.judge_documents(nothing).count() == 0
    assert quality.keep_good(docs).columns == docs.columns


def test_token_counts_match_the_library(docs, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = token_counts.count_tokens(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False)) and row["n_bytes"] == len(text.encode())
        assert row["over_limit"] == (row["n_tokens"] > 1024)
    assert token_counts.count_tokens(nothing).count() == 0


def test_byte_bpe_round_trip(docs, nothing):
    import tiktoken

    own = tiktoken.Encoding(
        "own", pat_str=token_counts.BYTE_LEVEL_PATTERN, mergeable_ranks=byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"), special_tokens={}
    )
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, starts=True)).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text and len(row["starts"]) == len(row["ids"])
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(nothing)).count() == 0
    coder = byte_bpe.ByteBpe(f"{FOLDER}/byte_bpe_50k.tiktoken")
    ids = next(coder.encode(pa.array(["a\U0001f600"])))
    assert byte_bpe.decode(ids[:2], coder.bytes_of) + byte_bpe.decode(ids[2:], coder.bytes_of) == "a\U0001f600".encode()
    assert coder.offsets("a\U0001f600", ids).tolist() == [0] + [1] * (len(ids) - 1)


@pytest.mark.parametrize("length", [16, 4096])
def test_packing_keeps_every_token_once(docs, nothing, length):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    rows = packing.pack_documents(docs.filter("doc_id <> 5").coalesce(1), length=length).collect()
    pieces, filled = defaultdict(list), defaultdict(int)
    for row in rows:
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
        pieces[row["doc_id"]].append(row)
    assert max(filled.values()) <= length
    for doc_id, own in pieces.items():
        ids = library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    assert len(pieces) == len(TEXTS) - 1
    assert packing.pack_documents(nothing).count() == 0


def test_word_tokens_match_the_library():
    words = packing.WordTokens(f"{FOLDER}/word_bpe_49k.json")
    rng = np.random.default_rng(5)
    # made-up texts of pieces that split in special ways
    parts = ["'s", "'", "'ll", "'re", "'V", "l", "e", "she", "Éß", "ŉ", "²", "42", " ", "\n", "\x1c", "\xa0", "\x85", "—", "’", "€", "&&", "<", "_", "\x00"]
    texts = ["", " ", "'", "\x1cabc", *("".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(3000))]
    texts.insert(7, None)

    def check(texts):
        for text, ids in zip(texts, words.encode(pa.array(texts, pa.string())), strict=True):
            assert ids.tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)

    check(texts)
    assert not words.by_chunk  # words are looked up without the signs and spaces around them
    check([f"{text or ''}{end}" for text in texts for end in ("Ω", "e\u0301", "<|endoftext|>")] + ["plain"])
    check([])


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(50):
        at = np.r_[0, np.cumsum(rng.integers(1, 6, 9))]
        penalty = rng.integers(0, 5, 10)

        def cost(cuts):
            return sum(8 - (b - a) + penalty[at.tolist().index(b)] for a, b in zip(cuts, cuts[1:]))

        options = [[0, *(int(at[i]) for i in range(1, 9) if mask >> i & 1), int(at[9])] for mask in range(0, 512, 2)]
        best = min(cost(o) for o in options if max(np.diff(o)) <= 8)
        assert cost(packing.choose_cuts(at, penalty, 8)) == best


def test_shingles_travel_in_six_bytes():
    hashes = np.array([0, 1, 2**48 - 1, 123456789012345], np.uint64)
    table = pa.Table.from_batches([near_copies._pack(np.array([1, 0, 1, 0]), {"tokens": near_copies._short(hashes)})])
    assert sum(len(x.as_py()) for x in table.column("tokens")) == 24
    assert near_copies._unpacked_tokens(table).tolist() == hashes[[1, 3, 0, 2]].tolist()


def test_near_copies_match_brute_force(docs, nothing):
    sets = {}
    for i, text in enumerate(TEXTS):
        found = [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in words(text)]
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_copies.group_near_copies(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_copies.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert near_copies.group_near_copies(nothing).count() == 0 and near_copies.keep_one_copy(nothing).count() == 0
    odd = docs.withColumns({name: F.lit(1) for name in ("__rows", "__key", "count", "key", "row")})
    assert near_copies.keep_one_copy(odd).columns == odd.columns and near_copies.keep_one_copy(odd).count() == len(set(group.values()))


def test_texts_stay_in_place_if_few_are_copies(spark, capsys):
    # made-up texts, of which two have a copy; the keys of all are too many to broadcast here, those of the copies aren't
    texts = [f"a{i} b{i} c{i} d{i} e{i} f{i}" for i in range(4000)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[5], texts[9]])), "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16000")
    try:
        kept = near_copies.keep_one_copy(docs)
        kept.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(4000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_large_group_of_edited_copies(spark):
    # made-up copies of one text with words put in, left out or replaced; the most edited ones link to few or none
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for _ in range(400):
        text = list(base)
        for place in rng.integers(0, len(base), rng.integers(0, 7)).tolist():
            text[place] = str(rng.choice(["", "new", f"{text[place]} more", "other words here"]))
        texts.append(" ".join(" ".join(text).split()))
    sets = []
    for text in texts:
        found = text.split()
        sets.append({tuple(found[k : k + 5]) for k in range(len(found) - 4)})
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 3 < len(set(group)) < 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r["doc_id"]: r["component_id"] for r in near_copies.group_near_copies(docs).collect()} == dict(enumerate(group))


def test_components(spark):
    links = spark.createDataFrame([(9, 8), (8, 7), (1, 2), (7, 3), (5, 5), (2, 1)], "a long, b long")
    found = {(r["node"], r["component"]) for r in components.components(links).collect()}
    assert found == {(9, 3), (8, 3), (7, 3), (3, 3), (1, 1), (2, 1)}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(40, 24))
    x = np.repeat(centers, 5, axis=0) + rng.normal(scale=0.08, size=(200, 24))
    x[7] = x[6]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [], [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    found = {r["vec_id"]: r for r in near_vectors.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    assert len(found) == len(rows)
    got = np.array([found[i]["n_links"] for i in range(200)])
    assert (got <= links.sum(axis=1)).all() and got.sum() >= 0.9 * links.sum()
    # No two of these groups are linked, and each holds together by the links that were found.
    group = list(range(200))
    for a, b in np.argwhere(np.triu(links)).tolist():
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert [found[i]["component_id"] for i in range(200)] == group and len(set(group)) < 100
    assert all(found[i]["kept"] == (group[i] == i) for i in range(200))
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors.group_near_vectors(nothing).count() == 0
    for i in range(200, len(rows)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_shards_are_even_and_gapless(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = shards.assign_shards(many, 4).collect()
    sizes, places = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == 2 * (r["doc_id"] % 50) + 1
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["position"])
    assert len(rows) == 3000 and max(sizes.values()) <= 1.01 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shards.assign_shards(docs, 4).count() == len(TEXTS) + 1 and shards.assign_shards(docs.limit(0), 4).count() == 0


def test_a_new_shard_only_receives_slots():
    sizes = {slot: 10 for slot in range(shards.SLOTS)}
    old = shards.first_map(4)
    new = shards.rebalanced(old, sizes, 5)
    assert new.version == 2 and {b for a, b in zip(old.shards, new.shards) if a != b} == {4}


def test_urls(spark):
    rows = [None, "no scheme", "HTTP://WWW.Example.NET/en/x?q", "http://a.example.com/de/1#t", "http://b.org/fr/", "http://c.net", "x://y://z"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    assert urls.judge_urls(pages.limit(0)).count() == 0
    found = [(r["host"], r["path"], r["rule"]) for r in urls.judge_urls(pages).orderBy("page_id").collect()]
    assert found == [
        ("", "", None), ("", "", None), ("www.example.net", "/en/x", "example.net/en/"), ("a.example.com", "/de/1", "example.com/de/"),
        ("b.org", "/fr/", "org/fr/"), ("c.net", "", None), ("y:", "//z", None),
    ]


def test_the_url_model_on_names_it_has_not_learned(spark):
    names = urls.labelled_names()
    model = urls.train(urls.labelled_urls(spark, [x for i, x in enumerate(names) if i % 4]))
    # names made up for the test, besides a quarter of the labelled ones
    unseen = [x for i, x in enumerate(names) if not i % 4]
    unseen += [(n, 1.0) for n in "viagra-shop roulette-king torrentz mega-jackpots sexcams pokerroom live-xxx payday-now".split()]
    unseen += [(n, 0.0) for n in "bakery-lane stonebridge harbour-view hillside-farm maple-valley teacher-notes quietriver oakwood".split()]
    frame = urls.labelled_urls(spark, unseen)
    scored = frame.select("label", (urls.block_score(F.col("host"), F.col("path"), model) >= 0.5).alias("blocked")).collect()
    for label in (0.0, 1.0):
        own = [r["blocked"] == (label == 1) for r in scored if r["label"] == label]
        assert len(own) > 80 and sum(own) >= 0.9 * len(own)


def test_private_data(spark, docs):
    # addresses, numbers and keys made up for the test
    texts = ["Write to anna.b@mail.example.com, call +1 (555) 010-2000.", "anna.b@mail.example.com is at 10.20.30.40", "password=abc123def456", "Version 2.0 of 2024-01-02"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [r["text"] for r in private.replace_private(frame, "k").orderBy("doc_id").collect()]
    mail = re.compile(r"[\w.]+@[\w.]+\w")
    assert mail.search(rows[0]).group() == mail.search(rows[1]).group() != "anna.b@mail.example.com"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", rows[0]) and "010-2000" not in rows[0] and "10.20.30.40" not in rows[1]
    assert rows[2].startswith("password=") and "abc123def456" not in rows[2] and rows[3] == texts[3]
    numbers = spark.range(5000).select(F.format_string("+1 (555) 010-%04d", F.col("id")).alias("text"))
    assert private.collisions(numbers, "k").count() == 0
    assert {r["doc_id"]: r["text"] for r in private.replace_private(docs, "k").collect()}[0] is None


def test_private_data_in_many_forms(spark):
    # names, numbers and secrets made up for the test: each text with the parts that must go
    found = {
        "Yesterday Jennifer Miller called.": ["Jennifer", "Miller"],
        "Ask Dr John Smith or Dr. Oluwaseun Adeyemi.": ["John", "Smith", "Oluwaseun", "Adeyemi"],
        "Then Anna Maria Schmidt and John F. O'Brien wrote.": ["Anna", "Maria", "Schmidt", "John", "Brien"],
        "Carlos García López met Ludwig van Bergen": ["Carlos", "García", "López", "Ludwig", "Bergen"],
        "Call 555-123-4567 or 030 1234567 now": ["555-123", "4567", "1234567"],
        "Call (030) 1234567, 01 23 45 67 89 or 0171/1234567": ["(030)", "1234567", "23 45"],
        '{"password": "abc123def456", "user": "x"}': ["abc123", "def456"],
        "{'api_key': 'p@ss w0rd!'} password=q@zz!word9 pwd: ab1!": ["p@ss", "w0rd", "q@zz", "word9", "ab1"],
        'token = "' + "k1" * 500 + '" and token=' + "k1" * 500: ["k1k1k1k1k1"],
        "Anna " * 2_000: ["Anna Anna Anna Anna Anna Anna Anna Anna"],
    }
    same = [
        "On 2024-01-02 version 1.2.3 had 10 000 000 users, 100-200 pages and 0.1234567 more.",
        "ISBN 978-3-16-148410-0, 01-02-2024, 05/2024, part 123-45",
        "The New York Times on Miller Street, Doctor Who and The Secret Garden",
        "The secret: a story. Password: see page two. token = None. A token of love: yes",
    ]
    texts = [*found, *same]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = private.replace_private(frame, "k").orderBy("doc_id").collect()
    left = [part for text, row in zip(texts, rows) for part in found.get(text, []) if part in row["text"]]
    assert left == [] and [(r["text"], r["n_private"]) for r in rows[len(found):]] == [(text, 0) for text in same]


def test_surrogates_change_every_entity_and_stay_distinct(spark):
    # names, secrets and numbers made up for the test, in many scripts
    letters = [chr(c) for a, b in ((0xC0, 0x250), (0x370, 0x530), (0x5D0, 0x5EB), (0x1E00, 0x1F00), (0x4E00, 0x4E80)) for c in range(a, b) if chr(c).isalpha()]
    signs = [c for c in "!#$%&()*+,-./:;<=>?@[]^_`{|}~×÷¡😀" if c]
    groups = {
        "surname": ["Ms " + a + b + c for a in "BGLN" for b in "aeiou" for c in "xyzt"] + ["Ms Nguyễn", "Ms Łukasz", "Ms Anna", "Ms Maria"],
        "secret": ['password = "' + c * 8 + '"' for c in letters + signs] + ["password = 'pässwört'", "password = '!!@@##$$'"],
        "ip": [f"10.{i}.0.{i}" for i in range(200)],
        "phone": [f"+1 (555) 010-{i:04}" for i in range(300)],
        "card": ["4539 1488 0343 6467", "4539148803436467", "6011000990139424"],
    }
    rows = [(kind, text) for kind, texts in groups.items() for text in texts]
    found = spark.createDataFrame(rows, "kind string, text string").select("kind", "text", private.replaced(F.col("text"), "k").alias("r")).collect()
    assert [r["text"] for r in found if r["r"]["text"] == r["text"] or r["r"]["n_private"] != 1] == []
    assert len({(r["kind"], r["r"]["text"]) for r in found}) == len(rows)
    new = {r["text"]: r["r"]["text"] for r in found}
    assert not set(new["Ms Nguyễn"][3:]) & set("ễ") and not set(new["password = '!!@@##$$'"][12:-1]) <= set("!@#$")
    assert all(len(a) == len(b) for a, b in new.items() if a.startswith("password"))
    # a number without a card's check digit
    assert private.replace_private(spark.createDataFrame([(1, "order 4539148803436468")], "doc_id int, text string").drop("x"), "k").first()["n_private"] == 0


def test_the_key_comes_from_the_session(spark):
    assert private.session_key(spark) != private.session_key(spark)
    spark.conf.set(private.KEY_SETTING, "a key for the test")
    try:
        assert private.session_key(spark) == "a key for the test"
    finally:
        spark.conf.unset(private.KEY_SETTING)


def test_languages(spark, docs):
    # made-up sentences from frequent words of two languages
    rng = np.random.default_rng(1)
    pools = {"en": "the and that with from this have which would there".split(), "de": "der und nicht eine auch werden sich wurde über nach".split()}
    rows = [(i, " ".join(rng.choice(pools[lang], 12)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.filter("doc_id < 80"))
    found = language.identify(frame.filter("doc_id >= 80"), model).join(frame, "doc_id")
    assert found.filter("lang_pred = lang and score between 0 and 1").count() == 40
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == odd[11 - 9] == "und" and len(odd) == len(TEXTS)
    assert language.train(frame.limit(0)) is None and {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_texts_in_unlearned_languages_are_dropped(spark):
    # made-up sentences from frequent words; the model learns only the first two languages
    rng = np.random.default_rng(2)
    pools = {
        "en": "the and that with from this have which would there people could their about after other some time over work".split(),
        "de": "der und nicht eine auch werden sich wurde über nach menschen könnte ihre andere einige zeit arbeit haben diese wenn".split(),
        "it": "la le un una che sono della questo anche più essere nella tutti quando perché lavoro tempo gente altri dopo".split(),
        "fi": "ja on ei että oli hän mutta niin kuin myös ihmiset voisi heidän jälkeen toinen joitakin aika työ tämä jossa".split(),
        "ru": "и в не на что он как это она по но они мы весь который человек время работа после другой".split(),
    }
    rows = [(i, " ".join(rng.choice(pools[lang], 40)), lang) for i, lang in enumerate(["en", "de"] * 60 + ["it", "fi", "ru"] * 10)]
    rows += [(200 + i, "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz  "), 300)), "random") for i in range(10)]
    rows += [(300 + i, f"{rows[80 + 2 * i][1]} {rows[81 + 2 * i][1]}", "both") for i in range(10)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = frame.filter("doc_id < 80")
    model = language.train(learned)
    kept = language.keep_identified(frame.filter("doc_id >= 80"), model, language.least_common_shares(learned, model))
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(80, 120), *range(300, 310)]


def test_common_n_grams_come_from_all_labelled_texts(spark):
    # made-up texts: the model learns from at most one of them, the counts need all
    frame = spark.createDataFrame([("word " * 5, "en")] * 3 + [("other " * 5, "en"), ("123", "en"), (None, "en")], "text string, lang string")
    model = language.train(frame, per_language=1)
    texts, sizes = language.texts_with_n_grams(language.labelled_texts(frame, "lang", "text"), model.languages)
    assert sizes.tolist() == [4] and sorted(set(texts[0].tolist())) == [0, 1, 3, 4]
    common = language.least_common_shares(frame, model)
    assert language.common_share("word word word", common.flags) == language.common_share("other other other", common.flags) == 1


def test_chunks_join_to_the_text():
    for text in TEXTS:
        assert "".join(chunks.cut(text or "")) == (text or "")


def test_a_memo_is_bounded_and_keeps_frequent_chunks():
    asked = []
    memo = chunks.Memo(lambda chunk: asked.append(chunk) or chunk.encode(), size=100_000)
    for i in range(5_000):
        assert memo[f"rare {i}"] == f"rare {i}".encode() and memo["often"] == b"often"
        assert len(memo) + len(memo.before) < 500
    assert asked.count("often") == 1 and memo["x" * 200] == b"x" * 200 and "x" * 200 not in memo
