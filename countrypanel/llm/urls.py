"""URL filter: site rules first, then a character language-model ratio.

Two smoothed variable-order Markov models are counted over all URLs: one of those whose host names an unwanted kind of
site, one of the others. A URL whose log-likelihood ratio per character is above a calibrated threshold is blocked.
Contexts of two, one and no characters are blended, and the alphabet is fixed, so the model's size is bounded.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import table

# (verdict, rule): the host's end and the path's start; the longest that fits wins.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# Parts of host names that mark unwanted sites and teach the model.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "dating", "gambling", "loan", "loans", "pills", "poker", "porn", "sex",
            "spam", "viagra", "warez", "xxx")
# All other characters share code 0, which also pads the start and the end.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789./-_"
SIZE = len(ALPHABET) + 1
# Characters of evidence at which a context counts as much as the shorter one behind it.
PRIOR = 20.0
# Share of wanted training URLs that the threshold may block.
MISTAKES = 0.01


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    found = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    def fits(rule: str) -> Column:
        site, _, start = rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")

    ordered = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, rule in ordered))


def trigrams(text: str) -> Column:
    """Codes of each three characters in a row of a text column, padded by two before and one after it."""
    padded = f"'  ' || {text} || ' '"
    code = " + ".join(f"{SIZE ** back} * instr('{ALPHABET}', substr({padded}, i - {back}, 1))" for back in (2, 1, 0))
    return F.expr(f"transform(sequence(3, length({text}) + 3), i -> {code})")


def model(urls: DataFrame) -> DataFrame:
    """Log ratio of the unwanted to the wanted model for every trigram code; ``urls`` has ``grams`` and ``unwanted``."""
    counts = urls.select("unwanted", F.explode("grams").alias("code")).groupBy("code").agg(
        F.count_if("unwanted").cast("double").alias("bad"), F.count_if(~F.col("unwanted")).cast("double").alias("good"))
    codes = urls.sparkSession.range(SIZE ** 3).withColumnRenamed("id", "code")
    dense = codes.join(counts, "code", "left").fillna(0.0)
    last, middle, context = "code % {0}".format(SIZE), "code % {0}".format(SIZE ** 2), "code div {0}".format(SIZE)

    def log_chance(n: str) -> str:
        def over(*keys: str) -> str:
            return f"sum({n}) over (partition by {', '.join(keys) or '1'})"

        none = f"({over(last)} + {PRIOR} / {SIZE}) / ({over()} + {PRIOR})"
        one = f"({over(middle)} + {PRIOR} * {none}) / ({over(f'({context}) % {SIZE}')} + {PRIOR})"
        return f"ln(({n} + {PRIOR} * {one}) / ({over(context)} + {PRIOR}))"

    return dense.selectExpr("code", f"{log_chance('bad')} - {log_chance('good')} as ratio")


def judge(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """All columns of ``pages`` and a struct ``judged``: host, path, rule, verdict, and the model's ``score``.

    A null URL or one without ``://`` has an empty host and path and score 0, and is allowed. With no unwanted or no
    wanted URL to learn from, only rules block. Equal URLs get equal verdicts; an empty table stays empty.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    parts = F.split("host", r"[.\-]")
    named = (pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"), host.alias("host"), path.alias("path"))
             .withColumn("unwanted", F.arrays_overlap(parts, F.array(*map(F.lit, UNWANTED)))))
    coded = named.withColumn("name", F.concat("host", "path")).withColumn("grams", trigrams("name"))
    taught = coded.where("host != ''").select("unwanted", "grams")
    # one number for each of SIZE^3 codes, whatever the input's size
    ratios = model(taught).agg(F.array_sort(F.collect_list(F.struct("code", "ratio"))).alias("m")).selectExpr(
        "array_join(transform(m, x -> string(float(x.ratio))), ' ') as m").first()["m"]
    ratio = f"split('{ratios}', ' ')"
    score = F.expr(f"aggregate(grams, 0D, (s, g) -> s + cast({ratio} as array<double>)[g]) / size(grams)")
    scored = coded.withColumn("score", F.when(F.col("host") == "", 0.0).otherwise(score))
    limit = scored.where("host != ''").agg(
        F.percentile_approx(F.when(~F.col("unwanted"), F.col("score")), 1 - MISTAKES, 10_000).alias("good"),
        F.count_if("unwanted").alias("bad")).first()
    threshold = max(0.0, limit["good"]) if limit["good"] is not None and limit["bad"] else float("inf")
    ruled = scored.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") > threshold, "block").otherwise("allow"))
    return ruled.select("row.*", F.struct("host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score").alias("judged"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge(table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "judged.*")
