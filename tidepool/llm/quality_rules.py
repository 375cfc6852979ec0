"""Quality rules whose cutoffs keep false rejection within a stated risk.

A rule rejects a document when one of its statistics exceeds a cutoff. The
cutoffs come from a labelled holdout, separately for each stratum (language).
For a rule and a stratum with ``n`` good holdout documents of which ``k``
exceed a cutoff, the cutoff is certified when the exact binomial probability
of ``k`` or fewer out of ``n`` at the permitted rate is below the error level.
Rejections of higher cutoffs are contained in those of lower ones, so the
statement holds for all certified cutoffs of a rule at once, and the one that
separates the labels best may be chosen among them. The permitted rate and the
error level are divided by the number of rules, and the error level also by the
number of strata (Bonferroni), so that with the chosen confidence *no* stratum
loses more than ``risk`` of its good documents to all rules together.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Cutoffs lie on a grid of this many steps from 0 to 1.
GRID = 200
RISK, ERROR = 0.05, 0.05


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _repeated_words(words: Column, width: int) -> Column:
    """How many words lie in windows of ``width`` words that occur twice."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"),
                                                                        i.alias("i"))))
        return let(placed, lambda p: let(repeated_starts(p), span))

    def repeated_starts(p: Column) -> Column:
        same = F.filter(p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"])
                        | (F.get(p, i + 1)["h"] == x["h"]))
        return F.array_sort(F.transform(same, lambda x: x["i"]))

    def span(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1),
                         lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) < width + 1, 0).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
            .otherwise(covered(h))))


def add_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with counts over each whole text; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in windows of 8 words that occur more than once),
    ``n_capitals`` and ``n_lines`` (lines with a word), all long. Columns of
    these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    without = lambda chars: F.length(body) - F.length(F.translate(body, chars, ""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.translate(x, SPACE_CHARS, "") != "")
    measured = F.struct(
        let(words_of(body), lambda w: F.struct(
            F.size(w).alias("n"), _repeated_words(w, REPEAT_WINDOW).alias("repeat"))).alias("w"),
        let(lines, lambda x: F.struct(
            F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"))
    long = lambda c: c.cast("long")
    return df.withColumns({
        "_m": measured,
        "word_chars": long(F.length(F.translate(body, SPACE_CHARS, ""))),
        "n_symbols": long(without(SYMBOLS)),
        "n_capitals": long(F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}", ""))),
    }).withColumns({
        "n_words": long(F.col("_m.w.n")),
        "n_repeat_words": long(F.col("_m.w.repeat")),
        "n_lines": long(F.col("_m.l.n")),
        "n_dup_lines": long(F.col("_m.l.n") - F.col("_m.l.distinct")),
    }).drop("_m")


def base_failed() -> Column:
    """Too short to judge, or mostly repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_levels() -> dict[str, Column]:
    """Each rule's statistic as a share from 0 to 1; higher is worse."""
    share = lambda part, whole: F.least(F.lit(1.0), F.coalesce(
        F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0)))
    return {"symbols": share("n_symbols", "word_chars"),
            "capitals": share("n_capitals", "word_chars"),
            "repeated lines": share("n_dup_lines", "n_lines"),
            "repeated words": share("n_repeat_words", "n_words")}


def log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1 by Stirling's series, shifted up by
    eight for full precision."""
    y = x + 8
    series = ((y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y)
              - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5)))
    product = x
    for i in range(1, 8):
        product = product * (x + i)
    return series - F.log(product)


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """The probability of at most ``k`` out of ``n`` at ``rate``, for ``k`` not
    above the mean (1 beyond it). The terms fall from ``k`` down and are
    summed until they cannot matter: twelve standard deviations and 60."""
    n, k = n.cast("double"), k.cast("double")
    top = F.exp(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
                + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * rate)) + 60).cast("int")
    ratio = (1 - rate) / rate
    total = F.aggregate(
        F.sequence(F.lit(0), terms),
        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda a, i: F.struct((a["sum"] + a["term"]).alias("sum"),
                              (a["term"] * (k - i) / (n - k + i + 1) * ratio).alias("term")),
        lambda a: a["sum"])
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(F.least(F.lit(1.0), top * total))


def choose_cutoffs(holdout: DataFrame, stratum: str, label: str, risk: float = RISK,
                   error: float = ERROR) -> DataFrame:
    """``stratum, rule, cutoff``: the certified cutoffs that help.

    ``holdout`` has the statistics, the stratum and ``label`` (1 good, 0 bad;
    other rows are passed over). A rule gets a row only where a certified
    cutoff rejects more bad documents than good ones. Of equal cutoffs the
    highest counts. The table has at most one row per stratum and rule.
    """
    rules = rule_levels()
    levels = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.ceil(level * GRID).cast("int").alias("level"))
        for name, level in rules.items()]))
    counts = (holdout.where(F.col(label).isin(0, 1))
              .select(F.col(stratum).alias("stratum"), F.col(label).alias("good"),
                      levels.alias("at"))
              .groupBy("stratum", "at.rule", "at.level")
              .agg(F.sum(F.col("good").cast("long")).alias("good"),
                   F.sum(1 - F.col("good").cast("long")).alias("bad")))
    # A cutoff just below a level rejects that level and all above it.
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    whole = Window.partitionBy("stratum", "rule")
    strata = holdout.where(F.col(label) == 1).agg(
        F.count_distinct(F.coalesce(F.col(stratum).cast("string"), F.lit("\0"))).alias("strata"))
    tested = (counts.withColumns({"rejected": F.sum("good").over(above),
                                  "caught": F.sum("bad").over(above),
                                  "n": F.sum("good").over(whole)})
              .where("level > 0 and caught > rejected")
              .crossJoin(F.broadcast(strata)))
    p = binomial_tail(F.col("n"), F.col("rejected"), risk / len(rules))
    return (tested.where(p * F.greatest("strata", F.lit(1)) * len(rules) <= error)
            .groupBy("stratum", "rule")
            .agg(F.max_by("level", F.struct(F.col("caught") - F.col("rejected"), "level"))
                 .alias("level"))
            .select("stratum", "rule", ((F.col("level") - 1) / GRID).alias("cutoff")))


def apply_cutoffs(df: DataFrame, cutoffs: DataFrame, stratum: str,
                  column: str = "within_cutoffs") -> DataFrame:
    """``df`` with a flag that is false where a rule's cutoff is exceeded.

    Strata without cutoffs pass. Null strata are a stratum of their own. A
    stratum has one row of cutoffs; their number is that of the strata.
    """
    table = (cutoffs.groupBy("stratum")
             .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cut"))
             .withColumnRenamed("stratum", "_stratum"))
    passes = F.lit(True)
    for name, level in rule_levels().items():
        passes = passes & F.coalesce(level <= F.col("_cut")[name], F.lit(True))
    return (df.join(table, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn(column, passes).drop("_stratum", "_cut"))
