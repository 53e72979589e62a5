"""URL filters: host and path rules first, then gradient-boosted trees on lexical features of the URL."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import column, lower_ascii, stored, table, unpacked, whole_row

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words in a host that mark an unwanted site; URLs with them serve as examples for the trees.
UNWANTED = ["adult", "ads", "bets", "casino", "pills", "spam"]
TRAINING_ROWS = 20_000        # most labelled URLs to learn from
SUFFIX_BINS = 1024            # host suffixes are hashed into so many bins; bounds the table of their rates


def host_of(url: Column) -> Column:
    """After the first ``://`` up to the path, lower-cased; empty where there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's path; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def features(url: Column) -> dict[str, Column]:
    """Lexical features; a null URL counts as an empty one."""
    url = F.coalesce(url, F.lit(""))
    host, path, size = host_of(url), path_of(url), F.greatest(F.char_length(url), F.lit(1))
    count = lambda text, characters: F.char_length(text) - F.char_length(F.translate(text, characters, ""))
    share = lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    return {"length": F.char_length(url), "depth": count(path, "/"), "digits": count(url, "0123456789") / size, "entropy": entropy,
            "parameters": F.when(url.contains("?"), 1 + count(url, "&")).otherwise(0),
            "host_length": F.char_length(host), "host_dots": count(host, "."), "host_hyphens": count(host, "-")}


def suffix_bin(url: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(host_of(url), ".", -2)), F.lit(SUFFIX_BINS))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """Judge every URL: by the longest rule that fits, else by trees trained on ``labelled`` (``url``, ``unwanted`` 0
    or 1).

    At most ``TRAINING_ROWS`` labelled URLs, those of smallest hash, train the trees. Besides the lexical features
    they see the smoothed share of unwanted URLs under the same host suffix. Without labelled URLs of both kinds there
    is nothing to learn, and URLs that no rule fits are allowed. A null URL has an empty host and path and goes to the
    trees like any other.

    Returns the input rows and columns plus ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``
    (``allow`` or ``block``), which replace input columns of those names.
    """
    sample = stored(labelled.select(F.coalesce("url", F.lit("")).alias("url"), F.col("unwanted").cast("double"))
                    .where("unwanted in (0, 1)").orderBy(F.xxhash64("url"), "url", "unwanted").limit(TRAINING_ROWS), "url-labels")
    mean, kinds = sample.agg(F.avg("unwanted"), F.count_distinct("unwanted")).first()
    url = F.col("url")
    rows = pages.select(whole_row(pages).alias("row"), column(pages, url_col).alias("url"))
    unwanted = F.lit(False)
    if kinds == 2:
        rates = stored(sample.groupBy(suffix_bin(url).alias("suffix")).agg(
            ((F.sum("unwanted") + 10 * F.lit(mean)) / (F.count(F.lit(1)) + 10)).alias("rate")), "suffix-rates")

        def described(df: DataFrame) -> DataFrame:
            known = df.withColumn("suffix", suffix_bin(url)).join(F.broadcast(rates), "suffix", "left")
            numbers = [v.cast("double").alias(f"f_{k}") for k, v in features(url).items()]
            known = known.select(*df.columns, *numbers, F.coalesce("rate", F.lit(mean)).alias("f_suffix"))
            return VectorAssembler(inputCols=[c for c in known.columns if c.startswith("f_")], outputCol="features").transform(known)

        trees = GBTClassifier(labelCol="unwanted", maxIter=10, maxDepth=3, stepSize=0.3, seed=1)
        model = trees.fit(described(sample).select("features", "unwanted").coalesce(2))
        rows = model.transform(described(rows))
        unwanted = vector_to_array("probability")[1] > 0.5
    host, path = host_of(url), path_of(url)
    judged = rows.select("row", host.alias("host"), path.alias("path"), unwanted.alias("unwanted")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    by_rule = reduce(lambda found, r: F.when(F.col("rule") == r, rules[r]).otherwise(found), rules, F.lit(None).cast("string"))
    return unpacked(judged, "row", pages.columns, host=F.col("host"), path=F.col("path"), rule=F.col("rule"),
                    verdict=F.coalesce(by_rule, F.when(F.col("unwanted"), "block").otherwise("allow")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per page. The trees learn from the pages' own hosts, labelled by words that mark unwanted sites."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    marked = host_of(F.col("url")).rlike(rf"(^|[.-])({'|'.join(UNWANTED)})([.-]|$)")
    return filter_urls(pages, pages.select("url", marked.cast("int").alias("unwanted")), RULES)
