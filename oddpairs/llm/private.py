"""Replacing personal data and secrets with keyed surrogates of the same kind and format.

A surrogate is made by moving each character within its own alphabet (digits,
capital or small vowels and consonants of a script) by a number that depends on
the key and on the characters already moved, once from the left and once from
the right; the first one always changes.  Each move can be undone, so different
entities of one format always get different surrogates, and none its own, without
a table of all entities; and an entity gets the same surrogate wherever it
occurs.  All of it is built-in Spark expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddpairs.llm.names import MEN, PARTICLES, SECOND_SURNAMES, SURNAME_TITLES, TITLES, WOMEN, any_of
from oddpairs.llm.quality import let

# A capitalised word of a name (O'Brien, McDonald, Meyer-Schmidt), and first names, with initials, up to a surname.
WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:-\p{Lu}\p{Ll}+){0,3}(?!\p{L})"
FIRST = rf"{any_of(WOMEN + MEN)}(?:-\p{{Lu}}\p{{Ll}}+)?(?!\p{{L}})"
SURNAME = rf"(?:(?i:{'|'.join(PARTICLES)}) ){{0,2}}{WORD}"
NAME = rf"{FIRST}(?: (?:{FIRST}|\p{{Lu}}\.)){{0,5}} {SURNAME}(?: {any_of(SECOND_SURNAMES)}(?!\p{{L}}))?"

# What names a secret, and the text between it and its value.
SECRET = r"(?i:password|passwd|pwd|passphrase|passwort|kennwort|contraseña|mot de passe|secret|token|api[_-]{0,1}key|(?:secret|private|access)[_-]key)[\"']{0,1} {0,2}"
# A value without quotes ends at a space or at the next field of an address.
PLAIN = r"(?:(?!&\w{1,40}=)[^\s\"'])"

# Kinds of entities with their Java patterns; the first that fits at a place wins.
PATTERNS = {
    "secret": r"(?<=[=:\"']|[=: ] )(?:"
    rf"(?<={SECRET}[=:] {{0,2}}\")(?!\")[^\n]+?(?<!\\)(?=\")|(?<={SECRET}[=:] {{0,2}}')(?!')[^\n]+?(?<!\\)(?=')"
    rf"|(?<={SECRET}[=:] {{0,2}}[\"']{{0,1}})(?={PLAIN}{{8}}|{PLAIN}{{0,7}}(?:\d|[^\w\s\"'.,;:)\]}}>]\w)|(?<== {{0,2}})(?!(?i:none|null|true|false)\b))"
    rf"{PLAIN}{{3,}}(?<![.,;:)\]}}>]))",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bgh[pousr]_[A-Za-z0-9]{36}\b|\beyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
    # National numbers: 555-123-4567, (030) 1234567, 030 1234567, 01 23 45 67 89, 612 34 56 78, 91 123 45 67.
    r"|(?<![\w(]|\d[.,/-])(?:1[ .-])?\d{3}(?<sign>[ .-])\d{3}\k<sign>\d{4}(?![\w-]|[.,]\d)"
    r"|(?<!\w)\(0\d{1,5}\) ?\d{3,8}(?:[ -]\d{2,5}){0,3}(?!\d)"
    r"|(?<!\w|\d[.,/-])(?!\d{4}(?:[ -]\d{4}){3})(?=(?:\d[ /-]?){9})0\d{1,4}[ /-]\d{3,8}(?:[ -]\d{2,5}){0,3}(?![\w-]|[.,]\d)"
    r"|(?<!\w|\d[.,/-])(?:0\d(?:[ .-]\d\d){4}|[6-9]\d\d(?:[ -]\d\d){3}|9\d[ -]\d{3}(?:[ -]\d\d){2})(?![\w-]|[.,]\d)",
    "account": r"\b\d{3}-\d{2}-\d{4}\b|\b\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b|\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:(?=[\p{{L}}'’-]++ ){NAME}"
    rf"|(?<=\b(?:{'|'.join(SURNAME_TITLES)}) ){SURNAME}"
    rf"|(?<=\b(?:{'|'.join(TITLES)})\.{{0,1}} )(?:(?:{WORD}|\p{{Lu}}\.)(?: \p{{Lu}}\.){{0,3}} )?{SURNAME})",
}
ANY = "|".join(PATTERNS.values())
# Cheap signs that a text may hold an entity: a telling character, or two capitalised words in a row.
SIGNS = (r"[@\d=:]", r"\p{Lu}\p{Ll}++\.? (?:\p{Ll}{1,5} ){0,2}\p{Lu}")
# What an entity keeps at its start or end: key prefixes, country codes and top-level domains.
KEPT_START = r"^(?:AKIA|ASIA|gh[pousr]_|eyJ|\+\d{1,3}(?=[ .(-])|)"
KEPT_END = r"(?:(?<=@.{1,250})\.\p{L}+|)$"

# Kinds whose signs are part of the format; those of secrets are replaced as well.
FORMATTED = "|".join(PATTERNS[kind] for kind in ("email", "access_key", "ip", "phone", "account", "person"))
CARD = r"^\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}$"

# Each letter moves within its own row; letters in none of them move among their neighbours in Unicode.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâäèéêëìíîïòóôöùúûü",
    "ãåæõøýÿ",
    "çðñþß",
    "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "ÃÅÆÕØÝ",
    "ÇÐÑÞ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρςστυφχψω",
    "άέήίόύώϊϋΐΰ",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "ΆΈΉΊΌΎΏΪΫϏ",
)
SIGNS_OF_SECRETS = ("!#$%&()*+,-./:;<=>?@[]^_`{|}~", "×÷")
KEY_SETTING = "spark.oddpairs.surrogateKey"


def session_key(spark: SparkSession) -> str:
    """The secret key in the session's setting ``spark.oddpairs.surrogateKey``; without it a new one, so that no run can be undone."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def _number(key: str, salt: Column) -> Column:
    """A number that can't be foreseen without the key."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(key + "\0"), salt), 256), 1, 12), 16, 10).cast("long")


def _step(by: Column, size: int, other: bool) -> Column:
    """How far to move among ``size``; never back to the same place if ``other``."""
    return F.pmod(by, F.lit(size - 1)) + 1 if other else by


def _letter_mover(rows: tuple[str, ...], any_sign: bool) -> Callable[[Column, Column, bool], Column]:
    """Moves a character within its row, other letters (and signs, if asked for) among eight neighbours of their case."""

    def move(letter: Column, by: Column, other: bool) -> Column:
        code = F.ascii(letter)
        near = code - code % 16 + F.pmod(F.floor(code % 16 / 2) + _step(by, 8, other), F.lit(8)) * 2 + code % 2
        moved = F.decode(F.unhex(F.lpad(F.hex(near), 8, "0")), "UTF-32")
        found = F.when(letter.rlike(r"[^\x00-\x7f\s]" if any_sign else r"(?![\x00-\x7f])\p{L}"), moved).otherwise(letter)
        for row in rows:
            at = F.instr(F.lit(row), letter)
            to = F.pmod(at - 1 + _step(by, len(row), other), F.lit(len(row))) + 1
            found = F.when(at > 0, F.substring(F.lit(row), to.cast("int"), F.lit(1))).otherwise(found)
        return found

    return move


def _move_octet(octet: Column, by: Column, other: bool) -> Column:
    return F.pmod(octet.cast("long") + _step(by, 256, other), F.lit(256)).cast("string")


def _moved(parts: Column, move: Callable[[Column, Column, bool], Column], key: str, movable: str) -> Column:
    """``parts`` with each moved by what has been moved before it, from the left and then from the right.

    The first part that fits the pattern ``movable`` is then moved anew, by all others, to another one.
    """
    start = F.array().cast("array<string>")

    def pass_over(parts: Column, way: str) -> Column:
        return F.aggregate(parts, start, lambda a, x: F.array_append(a, move(x, _number(key + way, F.array_join(a, ".")), False)))

    def change_first(found: Column, at: Column) -> Column:
        before, after = F.slice(found, F.lit(1), at - 1), F.slice(found, at + 1, F.size(found))
        own = move(F.get(parts, at - 1), _number(key + "first", F.array_join(F.concat(before, F.array(F.lit("")), after), ".")), True)
        return F.concat(before, F.array(own), after)

    at = F.array_position(F.transform(parts, lambda x: x.rlike(movable)), True).cast("int")
    moved = F.reverse(pass_over(F.reverse(pass_over(parts, "left")), "right"))
    return let(at, lambda at: F.when(at > 0, let(moved, lambda found: change_first(found, at))).otherwise(parts))


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity: same kind, script, length and format."""
    plain, secret = _letter_mover(ALPHABETS, False), _letter_mover((*ALPHABETS, *SIGNS_OF_SECRETS), True)

    def letters(text: Column) -> Column:
        return F.array_join(_moved(F.split(text, ""), plain, key, r"[\p{L}0-9]"), "")

    listed = WOMEN + MEN

    def name(word: Column) -> Column:
        # An unlisted name moves on until it isn't a listed one, so that no two names meet.
        found = F.aggregate(F.sequence(F.lit(1), F.lit(3)), letters(word), lambda a, _: F.when(a.isin(listed), letters(a)).otherwise(a))
        for names in (WOMEN, MEN):
            at = F.array_position(F.array(*map(F.lit, names)), word)
            to = F.pmod(at + _number(key, F.lit("names")) % (len(names) - 1), F.lit(len(names)))
            found = F.when(at > 0, F.get(F.array(*map(F.lit, names)), to.cast("int"))).otherwise(found)
        return F.when(word.isin(PARTICLES) & entity.contains(" "), word).otherwise(found)

    start, end = F.regexp_extract(entity, KEPT_START, 0), F.regexp_extract(entity, KEPT_END, 0)
    middle = F.substring(entity, F.length(start) + 1, F.length(entity) - F.length(start) - F.length(end))
    return (
        F.when(entity.rlike(f"^(?:{PATTERNS['ip']})$"), F.array_join(_moved(F.split(entity, r"\."), _move_octet, key, "."), "."))
        .when(entity.rlike(r"^(?! |.*  )\p{Lu}[\p{L}.'’ -]*(?<! )$"), F.array_join(F.transform(F.split(entity, " "), name), " "))
        .when(entity.rlike(f"^(?:{FORMATTED})$"), F.concat(start, letters(middle), end))
        .otherwise(F.array_join(_moved(F.split(entity, ""), secret, key, r"[^\s\"'\\]"), ""))
    )


def is_private(entity: Column) -> Column:
    """False for long numbers whose last digit isn't the check digit that every card number has."""
    digits = F.reverse(F.regexp_extract_all(entity, F.lit(r"\d"), F.lit(0)))

    def weighed(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (1 + i % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(digits, weighed), F.lit(0), lambda a, x: a + x)
    return F.when(entity.rlike(CARD), total % 10 == 0).otherwise(True)


def replaced(text: Column, key: str) -> Column:
    """A struct of ``text`` with surrogates and ``n_private``, the number of entities replaced."""

    def join(found: Column) -> Column:
        # The text between the entities, then each entity's surrogate after its piece.
        def follow(piece: Column, i: Column) -> Column:
            entity = F.get(found, i)
            return F.when(i < F.size(found), F.concat(piece, F.when(is_private(entity), surrogate(entity, key)).otherwise(entity))).otherwise(piece)

        new = F.when(F.size(found) > 0, F.array_join(F.transform(F.split(text, ANY), follow), "")).otherwise(text)
        return F.struct(new.alias("text"), F.size(F.filter(found, is_private)).cast("long").alias("n_private"))

    plain = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_private"))
    suspect = text.rlike(SIGNS[0]) | text.rlike(SIGNS[1])
    return F.when(suspect, let(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), join)).otherwise(plain)


def replace_private(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with its private data replaced: ``id_col, text, n_private``.

    The same ``key`` gives the same surrogates in every run; keep it secret.  A
    null text stays null with no entities; texts without private data stay as
    they are, and so do long numbers without a card's check digit.  Every row gives one row; other columns are left out.
    """
    rows = docs.select(docs[id_col].alias("id"), replaced(docs[text_col], key).alias("r"))
    return rows.select("id", "r.text", "r.n_private").withColumnRenamed("id", id_col)


def collisions(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity, with their number: empty if entities stay distinct."""
    found = docs.select(F.explode(F.regexp_extract_all(docs[text_col], F.lit(ANY), F.lit(0))).alias("entity")).distinct().filter(is_private(F.col("entity")))
    return found.groupBy(surrogate(F.col("entity"), key).alias("surrogate")).agg(F.count("*").alias("entities")).filter("entities > 1")
