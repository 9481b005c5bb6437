"""URL filtering: explicit rules first, then a logistic regression on character n-grams.

The model is trained on a small table of labelled URLs.  Its features are the
character n-grams of host and path, hashed into a fixed number of buckets, so a
few hundred labelled names also catch their variants.  Splitting, scoring and
matching are built-in Spark expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BUCKETS = 8192
SIZES = (3, 4, 5)  # characters of an n-gram

# The labelled table is made of these words: hosts to block hold one of the first, all others only ordinary ones.
BLOCKED_WORDS = (
    "adult casino poker roulette jackpot blackjack baccarat slots gambling bet bets betting bookie lottery porn xxx sex nude escorts webcams "
    "hookup milf fetish viagra cialis tramadol xanax steroids pills replica payday loans torrent warez keygen crack cracked "
    "phishing malware trojan ransomware botnet clickbait popunder spam backlinks followers doubler giveaway prize"
).split()
ORDINARY_WORDS = (
    "news weather city library university science journal cooking recipes garden museum history travel hiking football chess "
    "school kids learning health clinic hospital council python developer software music film book poetry photo art biology "
    "physics maths economics law bike train data river mountain letters northern estate shop store online club group world king "
    "star best top my the blog web site net home house street market food coffee bread water green blue red black white old new "
    "today daily times post radio studio design build tools cloud mail phone energy solar auto car parts sport fitness yoga dance "
    "theatre church village forum support docs wiki open free fast smart"
).split()
# Ordinary names that hold a blocked word by chance.
INNOCENT = "essex sussex middlesex wessex pillow pillar alphabet crackers cracker spamalot lotteries-board prized enterprize torrential casinograph nudelhaus sextant sextet".split()
PATHS = ("/", "/en/12", "/de/345.html", "/fr/678/", "/es/901", "/blog/2024/post", "")


class UrlRule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A to Z in lower case, and the path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(rest, upper, upper.lower()), path


def buckets(host: Column, path: Column) -> Column:
    """The distinct hash buckets of the character n-grams of host and path, which count apart."""

    def grams(text: Column, seed: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))

        def of_size(n: int) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - (n - 1), F.lit(1)))
            return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(seed), F.substring(padded, i, F.lit(n))), F.lit(BUCKETS)).cast("int"))

        return F.concat(*map(of_size, SIZES))

    return F.array_distinct(F.concat(grams(host, 0), grams(path, 1)))


def labelled_names() -> list[tuple[str, float]]:
    """Made-up host names, 1 for those to block: each word with some ordinary ones, joined in several ways."""
    names = []
    for label, words, partners in ((1.0, BLOCKED_WORDS, 20), (0.0, ORDINARY_WORDS, 8)):
        for i, word in enumerate(words):
            others = [ORDINARY_WORDS[(7 * i + 13 * k) % len(ORDINARY_WORDS)] for k in range(1, partners + 1)]
            pairs = [(word, other) if k % 2 else (other, word) for k, other in enumerate(others)]
            names += [(word, label), *((("", "-")[k // 2 % 2].join(pair), label) for k, pair in enumerate(pairs))]
    return names + [(name, 0.0) for name in INNOCENT]


def labelled_urls(spark: SparkSession, names: list[tuple[str, float]] | None = None) -> DataFrame:
    """The training table ``host, path, label``: made-up names under common endings and paths, 1 to block."""
    rows = []
    for i, (name, label) in enumerate(names or labelled_names()):
        ending, prefix = (".example.com", ".com", ".example.org", ".net", ".example.net", ".org", ".de")[i % 7], ("", "www.", "", "m.", "blog.")[i % 5]
        rows.append(f"('{prefix}{name}{ending}', '{PATHS[i % len(PATHS)]}', {label}D)")
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS labelled(host, path, label)")


def train(labelled: DataFrame) -> tuple[float, list[float]]:
    """Intercept and bucket weights of a logistic regression on ``host, path, label``, a table that fits one machine."""
    # Buckets become sparse features; hashing them once more may merge a few.
    sparse = HashingTF(inputCol="buckets", outputCol="features", numFeatures=1 << 18, binary=True)
    rows = labelled.select("label", buckets(labelled["host"], labelled["path"]).cast("array<string>").alias("buckets")).coalesce(1)
    features = sparse.transform(rows).select("label", "features").cache()
    model = LogisticRegression(regParam=0.0005, maxIter=30, standardization=False).fit(features)
    features.unpersist()
    weights = model.coefficients.toArray()
    each = labelled.sparkSession.range(0, BUCKETS, 1, 1).select("id", F.array(F.col("id").cast("string")).alias("buckets"))
    return model.intercept, [float(weights[r["features"].indices[0]]) for r in sparse.transform(each).orderBy("id").collect()]


def block_score(host: Column, path: Column, model: tuple[float, list[float]]) -> Column:
    """The model's probability, from 0 to 1, that the URL should be blocked."""
    intercept, weights = model
    table = F.split(F.lit(" ".join(f"{w:.6g}" for w in weights)), " ").cast("array<double>")
    total = F.aggregate(buckets(host, path), F.lit(intercept), lambda a, i: a + F.get(table, i))
    return 1 / (1 + F.exp(-total))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = RULES,
    labelled: DataFrame | None = None,
    threshold: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``id_col, host, path, rule, verdict, block_score``.

    ``verdict`` is ``block`` or ``allow``: the longest fitting rule's, else that
    of the model, which blocks from ``threshold`` on.  ``labelled`` replaces the
    built-in training table and must fit one machine.  A null URL or one without
    ``://`` has an empty host and path and no rule, and is judged by the model.
    Other columns are left out.
    """
    model = train(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    host, path = host_and_path(pages[url_col])
    rows = pages.select(pages[id_col].alias("id"), host.alias("host"), path.alias("path"))
    scored = rows.withColumns({"r": matching_rule(F.col("host"), F.col("path"), rules), "block_score": block_score(F.col("host"), F.col("path"), model)})
    own = F.when(F.col("block_score") >= threshold, F.lit("block")).otherwise(F.lit("allow"))
    out = scored.select("id", "host", "path", "r.rule", F.coalesce("r.verdict", own).alias("verdict"), "block_score")
    return out.withColumnRenamed("id", id_col)
