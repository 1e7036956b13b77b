"""Quality rules for documents: fixed rules, then robust multivariate outliers.

Texts of one language and source resemble each other. Each such group gets a centre and a
scatter matrix of its transformed text statistics by the minimum covariance determinant:
the estimates come from that half of the documents whose covariance has the smallest
determinant, so junk cannot distort what it is judged by. Few documents make an uncertain
estimate, so each group's is drawn towards its language's, and that towards the whole
corpus's, the less the more documents it has. Documents far from the centre by Mahalanobis
distance are rejected. All of it is DataFrame expressions and grouped sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.common import written

SPACE = r"[\x20\x09-\x0D]+"
# So many documents of its own count as much for a group as the wider estimate that it is drawn towards.
# A centre is known from fewer documents than a scatter matrix, and sources differ more in it.
PRIOR_DOCUMENTS = {"centre": 5, "scatter": 30}
# The search ends when no group's scatter matrix shrinks by more than this, in log determinant.
LEAST_GAIN = 0.01
SALTS = 32
# The spread that a statistic has at least, in transformed units: most texts have no symbol or repeated line at all.
LEAST_SPREAD = (0.30, 0.06, 0.35, 0.80, 0.80)
# Squared distance beyond which a document is rejected; a normal group of five statistics exceeds it once in 50 million.
CUTOFF = 45.0
_BIN = 16.0


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column, window: int = 3) -> Column:
    """Words inside windows that occur twice or more in the text, the first occurrence included."""
    hashed = _let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - window + 1, F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, window)]).alias("h"), i.alias("i"))))
    starts = _let(F.sort_array(hashed), lambda s: F.transform(
        F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"]))
    return _let(F.sort_array(starts), lambda p: F.aggregate(
        F.transform(p, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(p, j + 1) - x, F.lit(window)))),
        F.lit(0).cast("long"), lambda total, n: total + n))


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text: words, characters in words, symbols, repeated lines and repeated words.

    A line is repeated if it has a word and equals an earlier line. Null and empty texts count as zero throughout.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
    ))


def _vector() -> Column:
    """The statistics on scales where ordinary texts spread about evenly."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return F.array(
        F.log1p(n), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        *[F.log1p(100 * F.col(c) / n) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")])


def _levels() -> list[Column]:
    """Ids of the groups that a row belongs to: its language and source, its language, and the corpus."""
    lang = [F.isnull("lang"), F.col("lang")]
    return [F.xxhash64(*lang, F.isnull("source"), F.col("source")), F.xxhash64(*lang, F.lit(1)), F.lit(0).cast("long")]


def _with_group(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Each row with its group's values, as an inner join. A large group is spread over many join keys."""
    salted = values.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64("vector"), F.lit(SALTS)).cast("int")).join(salted, ["group", "salt"]).drop("salt")


def _distance(vector: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance; ``inverse`` is the inverse scatter matrix, row after row."""
    size = len(LEAST_SPREAD)
    gap = [F.get(vector, F.lit(i)) - F.get(centre, F.lit(i)) for i in range(size)]
    return sum(gap[i] * gap[j] * F.get(inverse, F.lit(i * size + j)) for i in range(size) for j in range(size))


def _scatter(rows: DataFrame) -> DataFrame:
    """Number of rows, centre and scatter matrix, row after row, of each group."""
    size = range(len(LEAST_SPREAD))
    value = [F.get("vector", F.lit(i)) for i in size]
    sums = rows.groupBy("group").agg(
        F.count("*").alias("n"), *[F.avg(value[i]).alias(f"m{i}") for i in size],
        *[F.covar_pop(value[i], value[j]).alias(f"c{i}{j}") for i in size for j in size if j >= i])
    cell = lambda i, j: F.col(f"c{min(i, j)}{max(i, j)}") + (F.lit(LEAST_SPREAD[i] ** 2) if i == j else F.lit(0.0))
    return sums.select("group", "n", F.array(*[F.col(f"m{i}") for i in size]).alias("centre"),
                       F.array(*[cell(i, j) for i in size for j in size]).alias("scatter"))


def _inverted(models: DataFrame) -> DataFrame:
    """``models`` with the inverse and the log determinant of each scatter matrix.

    The matrix is inverted by Gauss-Jordan elimination, written out as column expressions.
    """
    size, given = range(len(LEAST_SPREAD)), models.columns
    steps = models.select(*given, F.lit(0.0).alias("log_det"),
                          *[F.get("scatter", F.lit(i * len(LEAST_SPREAD) + j)).alias(f"a{i}{j}") for i in size for j in size],
                          *[F.lit(float(i == j)).alias(f"b{i}{j}") for i in size for j in size])
    for k in size:
        pivot = F.col(f"a{k}{k}")
        steps = steps.select(*given, (F.col("log_det") + F.log(pivot)).alias("log_det"), *[
            (F.col(f"{m}{k}{j}") / pivot if i == k else F.col(f"{m}{i}{j}") - F.col(f"a{i}{k}") * F.col(f"{m}{k}{j}") / pivot).alias(f"{m}{i}{j}")
            for m in "ab" for i in size for j in size])
    return steps.select(*given, "log_det", F.array(*[F.col(f"b{i}{j}") for i in size for j in size]).alias("inverse"))


def _nearest_half(rows: DataFrame, model: DataFrame) -> DataFrame:
    """The rows of each group nearest to its centre: half of them, up to the width of a distance bin."""
    far = _with_group(rows, model.select("group", "centre", "inverse")).select(
        "group", "vector", F.floor(F.log(_distance(F.col("vector"), F.col("centre"), F.col("inverse")) + 1e-9) * _BIN).alias("bin"))
    counts = far.groupBy("group", "bin").count()
    running = F.sum("count").over(Window.partitionBy("group").orderBy("bin"))
    limits = counts.select("group", "bin", running.alias("upto"), F.sum("count").over(Window.partitionBy("group")).alias("all"))
    limits = limits.where("2 * upto >= all").groupBy("group").agg(F.min("bin").alias("limit"))
    return _with_group(far, limits).where("bin <= limit").select("group", "vector")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre and scatter matrix of each group of ``group``, ``vector`` rows.

    Start from medians and quartile ranges, which junk cannot move far. Then take the half
    nearest to the centre and estimate anew, and keep what has the smaller determinant, until
    no group gains. Half of the documents understate the scatter, so it is widened until the
    median distance is no larger than that of a normal distribution. ``n`` is the size of the half.
    """
    size, parts = range(len(LEAST_SPREAD)), ("n", "centre", "scatter", "log_det", "inverse")
    quartiles = rows.groupBy("group").agg(*[
        F.percentile_approx(F.get("vector", F.lit(i)), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(f"q{i}") for i in size])
    spread = lambda i: F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, 2) + LEAST_SPREAD[i] ** 2
    start = quartiles.select("group", F.lit(0).cast("long").alias("n"), F.array(*[F.get(f"q{i}", F.lit(1)) for i in size]).alias("centre"),
                             F.array(*[spread(i) if i == j else F.lit(0.0) for i in size for j in size]).alias("scatter"))
    # Any estimate from a half replaces the start.
    model = written(_inverted(start).withColumn("log_det", F.lit(float("inf"))), "quality-model")
    gain = float("inf")
    while gain > LEAST_GAIN:
        found = _inverted(_scatter(_nearest_half(rows, model))).select("group", F.struct(*parts).alias("new"))
        both = model.select("group", F.struct(*parts).alias("old")).join(found, "group")
        best = F.when(F.col("new.log_det") < F.col("old.log_det"), F.col("new")).otherwise(F.col("old"))
        both = both.select("group", best.alias("best"), (F.col("old.log_det") - best["log_det"]).alias("gain"))
        model = written(both.select("group", "best.*", "gain"), "quality-model")
        gain = model.agg(F.max("gain")).first()[0] or 0.0
    distance = _distance(F.col("vector"), F.col("centre"), F.col("inverse"))
    median = _with_group(rows, model).groupBy("group").agg(F.percentile_approx(distance, 0.5, 1000).alias("middle"))
    widened = F.transform("scatter", lambda x: x * F.greatest(F.col("middle") / 4.351, F.lit(1.0)))
    return model.join(median, "group").select("group", "n", "centre", widened.alias("scatter"))


def _drawn(models: DataFrame, own: str, wide: str) -> DataFrame:
    """``models`` with the struct ``own`` drawn towards ``wide``: a weighted mean by numbers of documents."""
    n = F.coalesce(F.col(f"{own}.n"), F.lit(0))

    def mean(part: str) -> Column:
        share = n / (n + PRIOR_DOCUMENTS[part])
        both = F.zip_with(f"{own}.{part}", f"{wide}.{part}", lambda x, y: share * x + (1 - share) * y)
        return F.coalesce(both, F.col(f"{wide}.{part}")).alias(part)

    return models.withColumn(own, F.struct(n.alias("n"), mean("centre"), mean("scatter")))


def group_models(groups: DataFrame, found: DataFrame) -> DataFrame:
    """What each group's documents are judged by: ``group``, ``centre`` and ``inverse``.

    ``groups`` names the group ids of the three levels of ``found``. A scatter matrix from few
    documents overstates distances on average; the last factor makes up for it.
    """
    for level in ("source", "language", "corpus"):
        model = found.select(F.col("group").alias(f"{level}_group"), F.struct("n", "centre", "scatter").alias(level))
        groups = groups.join(model, f"{level}_group", "left")
    drawn = _drawn(_drawn(groups, "language", "corpus"), "source", "language")
    known = F.col("source.n") + PRIOR_DOCUMENTS["scatter"]
    wider = F.transform("source.scatter", lambda x: x * known / (known - len(LEAST_SPREAD) - 1))
    return _inverted(drawn.select(F.col("source_group").alias("group"), "source.centre", wider.alias("scatter"))).select("group", "centre", "inverse")


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdicts: ``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept``.

    Texts of fewer than 50 words, or with more than half their words in repeated windows,
    fail at once; the estimates come from the others. Null languages and sources form groups
    like any other. Repeated rows are judged each. ``distance`` is null for texts that fail at once.
    """
    counted = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("s"))
    failed = (F.col("s.n_words") < 50) | (100 * F.col("s.n_repeat_words") > 50 * F.col("s.n_words"))
    counted = written(counted.select("doc_id", "lang", "source", "s.*", failed.alias("base_failed")), "quality-counts")
    names = ("source_group", "language_group", "corpus_group")
    rows = counted.select("*", _vector().alias("vector"), *[level.alias(name) for level, name in zip(_levels(), names)])
    sound = rows.where(~F.col("base_failed")).select(F.explode(F.array(*names)).alias("group"), "vector")
    found = written(robust_estimates(written(sound, "quality-vectors")), "quality-model")
    model = written(group_models(rows.select(*names).distinct(), found), "quality-model")
    rows = rows.withColumnRenamed("source_group", "group")
    distance = F.when(~F.col("base_failed"), _distance(F.col("vector"), F.col("centre"), F.col("inverse")))
    return _with_group(rows, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= CUTOFF, F.lit(True))).alias("kept"))
