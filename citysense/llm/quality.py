"""Quality rules: text statistics per document, and robust rejection of outlying documents.

A few statistics of each text are transformed and compared with those of the
other documents of the same language and source.  Centre and scatter are
minimum-covariance-determinant estimates: concentration steps keep the half
of a group that lies closest to its current estimate and estimate again, so
junk does not shift what counts as usual.  Documents whose Mahalanobis
distance is too large are rejected.

Texts are read once.  The steps run over the saved statistics, one small
aggregation each; groups enter only as sums, so a large source is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm.tables import WHITE_SPACE, read_documents, text_or_empty
from citysense.sources.scratch import new_output_path

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

CONCENTRATION_STEPS = 4
MIN_GROUP = 50
# Squared distance beyond which a document is rejected: the chi-squared value with 4 degrees of freedom that one
# usual document in a million exceeds.
MAX_DISTANCE = 33.4
# A half-sample understates the scatter of 4 normal variables by this factor.
HALF_SAMPLE_SCALE = 2.1
# Smallest standard deviation of each transformed statistic: what differs by less is not unusual, even in a source
# whose texts agree exactly.  Each is small enough for its statistic to reject a text by itself: the duplicate-line share
# stays below 1, and the repeated-word share of texts that pass the base rules is at most 0.2.
FEATURES = {"log_word_length": 0.12, "log_symbol_rate": 0.15, "duplicate_line_share": 0.1, "repeated_word_share": 0.03}

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with word, symbol, repeated-line and repeated-word counts and the verdict of the base rules.

    Words are runs of characters other than ASCII white space.  `n_repeat_words` counts the words inside 5-word
    windows that occur twice or more.  A NULL text has no words.  Input columns named like a result are replaced.
    """
    names = {*STATISTICS, "base_failed"}
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    body = text_or_empty(text)
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)
    # Splitting leaves an empty word before leading and after trailing white space.
    words = F.array_remove(F.split(body, f"[{WHITE_SPACE}]+", -1), "")
    symbols = F.when(body.rlike(f"[{SYMBOLS}]"), F.length(body) - F.length(F.translate(body, SYMBOLS, "")))
    split = docs.select(
        *own,
        F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        words.alias("__words"),
    )
    first = split.withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long")).withColumn(
        "__words", F.transform("__words", lambda w: F.xxhash64(w)))
    at = lambda i, k: F.get("__words", i + k)
    windows = F.when(F.size("__words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(0), F.size("__words") - WINDOW_WORDS),
        lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW_WORDS)])))
    hashed = first.withColumn("__windows", windows)
    # Most texts repeat nothing; only the others are sorted to find where their repeated windows start.
    ordered = hashed.withColumn("__sorted", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("__sorted", k)["h"] == x["h"], F.lit(False))
    starts = F.sort_array(F.transform(
        F.filter("__sorted", lambda x, k: same(x, k + 1) | (F.when(k > 0, same(x, k - 1)).otherwise(F.lit(False)))),
        lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"])
    counted = ordered.select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names],
        F.size("__words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def feature_columns() -> list[Column]:
    """The transformed statistics, all near normal for ordinary prose."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log(chars / words),
        F.log1p(100 * F.col("n_symbols") / chars),
        F.col("n_dup_lines") / (F.col("n_dup_lines") + F.sqrt(words)),
        F.col("n_repeat_words") / words,
    ]


def _distance(features: list[Column], estimate: Column) -> Column:
    """Squared Mahalanobis distance to an estimate (centre and lower Cholesky factor), by forward substitution."""
    solved: list[Column] = []
    for i, x in enumerate(features):
        rest = x - estimate[f"m{i}"]
        for j, z in enumerate(solved):
            rest = rest - estimate[f"l{i}{j}"] * z
        solved.append(rest / estimate[f"l{i}{i}"])
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _estimates(rows: DataFrame, scale: float) -> DataFrame:
    """Centre and Cholesky factor of the scatter of x0, x1, ... per group, with the smallest deviations added."""
    floors = list(FEATURES.values())
    n = range(len(floors))
    sums = rows.groupBy("group").agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in n],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in n for j in n if j <= i])
    for i in n:
        for j in range(i + 1):
            rest = scale * F.col(f"c{i}{j}") + (floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2))) if i == j else rest / F.col(f"l{j}{j}")
            sums = sums.withColumn(f"l{i}{j}", value)
    factor = [f"m{i}" for i in n] + [f"l{i}{j}" for i in n for j in range(i + 1)]
    return sums.select("group", F.struct(*factor).alias("estimate"))


def robust_estimates(rows: DataFrame, steps: int = CONCENTRATION_STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimates per group of `rows` (group, x0, x1, ...), one row a group."""
    n = range(len(FEATURES))
    medians = rows.groupBy("group").agg(F.struct(
        *[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in n],
        *[F.lit(floor if i == j else 0.0).alias(f"l{i}{j}") for i, floor in enumerate(FEATURES.values())
          for j in range(i + 1)]).alias("estimate"))
    current = medians.checkpoint()
    for _ in range(steps):
        measured = rows.join(current, "group").withColumn(
            "distance", _distance([F.col(f"x{i}") for i in n], F.col("estimate")))
        half = measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
        nearest = measured.join(half, "group").where(F.col("distance") <= F.col("middle"))
        current = _estimates(nearest, HALF_SAMPLE_SCALE).checkpoint()
    return current


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """`docs` with text statistics, `base_failed`, the squared `distance` from the usual text, and `kept`.

    Documents that fail a base rule are rejected and take no part in the estimates (their distance is NULL).
    Languages and sources may be NULL, which counts as a value; those with fewer than 50 documents are compared
    with each other's together.  Repeated rows are judged alike and all kept in the result; an empty table gives an
    empty result.  Input columns named like a result are replaced.
    """
    spark = docs.sparkSession
    group = F.struct(F.col(lang).alias("lang"), F.col(source).alias("source"))
    taken = {"distance", "kept"}
    path = new_output_path(spark, "text-statistics")
    counted = with_text_statistics(docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]), text)
    counted.write.parquet(path)
    saved = spark.read.schema(counted.schema).parquet(path)

    label = F.to_json(group)
    usual = saved.where(~F.col("base_failed")).select(
        label.alias("group"), *[x.alias(f"x{i}") for i, x in enumerate(feature_columns())])
    sizes = usual.groupBy("group").count().select(
        "group", F.when(F.col("count") >= MIN_GROUP, F.col("group")).otherwise(F.lit("")).alias("pool")).checkpoint()
    pooled = usual.join(sizes, "group").drop("group").withColumnRenamed("pool", "group")
    estimates = sizes.join(robust_estimates(pooled).withColumnRenamed("group", "pool"), "pool").select(
        F.col("group").alias("__group"), "estimate")

    names = saved.columns
    judged = saved.withColumn("__group", F.when(~F.col("base_failed"), label)).join(estimates, "__group", "left")
    judged = judged.withColumn("distance", _distance(feature_columns(), F.col("estimate")))
    return judged.select(*[F.col(f"`{c}`") for c in names], "distance",
                         (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"))


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    judged = judge_quality(read_documents(spark, root).select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")
