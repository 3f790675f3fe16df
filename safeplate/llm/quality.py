"""Quality rules: fixed limits and robust multivariate outliers, in DataFrame operations only.

Every document is described by a few statistics of its whole text. Within each language and source, location and
spread of the transformed statistics are estimated by the minimum covariance determinant, so that bad documents
don't widen the spread that should expose them. Documents too far from the centre are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.llm.tables import read_corpus, stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


#: Characters that mark tables, markup and other text that isn't prose.
SYMBOLS = "#*$%&|<>"


def _shift_left(number: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", number, bits)


def _shift_right(number: Column, bits: Column) -> Column:
    return F.call_function("shiftright", number, bits)


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text; a null text counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the characters of ``#*$%&|<>``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words in a
    run of three words that the text has at least twice. They replace columns of these names.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    counted = (docs.withColumns({"__words": F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), "__lines": lines})
               .withColumns({
                   "n_words": F.size("__words").cast("long"),
                   "word_chars": F.char_length(F.regexp_replace(whole, SPACE, "")).cast("long"),
                   "n_symbols": (F.char_length(whole) - F.char_length(F.translate(whole, SYMBOLS, ""))).cast("long"),
                   "n_lines": F.size("__lines").cast("long"),
                   "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                   "__hashes": F.transform("__words", lambda word: F.xxhash64(word)),
                   # a place in the text needs so many bits
                   "__bits": F.length(F.bin(F.size("__words")))}))
    # Each run of three words is one number: the top bits of its hash, then its place. Sorted, equal runs are
    # neighbours; the places of the runs with an equal neighbour, sorted again, show which words they cover.
    bits = F.col("__bits")
    runs = F.transform(
        F.slice("__hashes", 1, F.greatest(F.size("__hashes") - 2, F.lit(0))),
        lambda word, i: _shift_left(_shift_right(F.xxhash64(word, F.get("__hashes", i + 1), F.get("__hashes", i + 2)), bits),
                                    bits).bitwiseOR(i.cast("long")))
    same = lambda run, i: _shift_right(run, bits) == _shift_right(F.get("__runs", i), bits)
    repeated = F.filter("__runs", lambda run, i: same(run, i - 1) | same(run, i + 1))
    place = lambda run: run.bitwiseAND(_shift_left(F.lit(1).cast("long"), bits) - 1)
    # least() passes over the null after the last place
    covered = F.transform("__places", lambda at, i: F.least(F.lit(3).cast("long"), F.get("__places", i + 1) - at))
    return (counted.withColumn("__runs", F.sort_array(runs))
            .withColumn("__places", F.sort_array(F.transform(repeated, place)))
            .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n))
            .drop("__words", "__lines", "__hashes", "__bits", "__runs", "__places"))


def fails_limits(min_words: int = 50, max_repeated: int = 50) -> Column:
    """Whether a document has too few words, or more than ``max_repeated`` percent of them in repeated runs."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))


#: Words that a phrase of ten words covers when it stands in a text twice.
ONE_PHRASE = 20


def _measures() -> list[Column]:
    """Log of the mean word length, root of the share of symbols, shares of repeated lines and repeated words.

    One repeated line and one repeated phrase don't count: they are a large share of a short text, but say nothing.
    """
    share = lambda part, whole: part / F.greatest(F.col(whole), F.lit(1))
    beyond = lambda part, n: F.greatest(F.col(part) - n, F.lit(0))
    return [F.log(F.greatest(share(F.col("word_chars"), "n_words"), F.lit(0.1))),
            F.sqrt(share(F.col("n_symbols"), "word_chars")),
            share(beyond("n_dup_lines", 1), "n_lines"), share(beyond("n_repeat_words", ONE_PHRASE), "n_words")]


#: Squared distance that 1 in 10,000 normal vectors of four measures exceeds.
CUTOFF = 23.5
#: So far may each measure lie from the centre of its group, however alike the others are: words a quarter longer,
#: symbols for one in twenty characters, a quarter of the lines or of the words repeated.
TOLERATED = [math.log(1.25), math.sqrt(0.05), 0.25, 0.25]
LEAST_SPREAD = [x / math.sqrt(CUTOFF) for x in TOLERATED]
#: Share of a group that the estimates rest on, and the factor that makes their spread right for normal data.
CORE, CORE_FACTOR = 0.75, 1.49
N = len(LEAST_SPREAD)
X = [f"__x{i}" for i in range(N)]
PAIRS = [(i, j) for i in range(N) for j in range(i + 1)]
CENTRE = [f"__m{i}" for i in range(N)]
SPREAD = [f"__c{i}{j}" for i, j in PAIRS]


def _squared_distance() -> Column:
    """Mahalanobis distance, squared, from the centre ``__m`` with the Cholesky factor ``__l`` of the spread."""
    solved: list[Column] = []
    for i in range(N):
        rest = F.col(X[i]) - F.col(f"__m{i}")
        for j in range(i):
            rest = rest - F.col(f"__l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"__l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _factored(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``__l`` of the spread to covariances ``__c``, column by column."""
    for j in range(N):
        inner = lambda i, j=j: sum((F.col(f"__l{i}{k}") * F.col(f"__l{j}{k}") for k in range(j)), F.lit(0.0))
        groups = groups.withColumn(f"__l{j}{j}", F.sqrt(F.greatest(
            F.col(f"__c{j}{j}") * CORE_FACTOR - inner(j), F.lit(0.0)) + LEAST_SPREAD[j] ** 2))
        groups = groups.withColumns({f"__l{i}{j}": (F.col(f"__c{i}{j}") * CORE_FACTOR - inner(i)) / F.col(f"__l{j}{j}")
                                     for i in range(j + 1, N)})
    return groups


def _moments() -> list[Column]:
    return [*[F.avg(x).alias(m) for x, m in zip(X, CENTRE, strict=True)],
            *[F.covar_pop(X[i], X[j]).alias(c) for (i, j), c in zip(PAIRS, SPREAD, strict=True)]]


def _starts(rows: DataFrame) -> DataFrame:
    """Three first guesses of each group: its means and covariances, its medians, and these with its quartile ranges."""
    first = stored(rows.groupBy("__pool").agg(
        F.count("*").alias("__n"), *_moments(),
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], 10_000).alias(f"__q{i}") for i, x in enumerate(X)]), "starts")
    medians = [F.col(f"__q{i}")[1].alias(m) for i, m in enumerate(CENTRE)]
    # the quartiles of normal data lie 1.349 standard deviations apart
    ranges = [((F.col(f"__q{i}")[2] - F.col(f"__q{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0) for i, j in PAIRS]
    guesses = [[*CENTRE, *SPREAD], [*medians, *[F.lit(0.0).alias(c) for c in SPREAD]],
               [*medians, *[r.alias(c) for r, c in zip(ranges, SPREAD, strict=True)]]]
    tables = [first.select("__pool", "__n", F.lit(k).alias("__start"), *guess) for k, guess in enumerate(guesses)]
    return tables[0].union(tables[1]).union(tables[2])


def _least_determinants(rows: DataFrame, steps: int) -> DataFrame:
    """For each ``__pool`` of ``rows`` its size ``__n`` and ``__e``, centre and covariances of its tightest core.

    From each start, concentration steps follow: the three quarters of a group nearest to its centre give the next
    centre and covariances, whose determinant can only fall. The start that ends with the least determinant counts.
    """
    group = ["__pool", "__start", "__n"]
    centres = _starts(rows)
    for _ in range(steps):
        centres = stored(_factored(centres), "centres")
        near = rows.join(centres, "__pool").select(*group, *X, _squared_distance().alias("__d"))
        reach = stored(near.groupBy(*group).agg(F.percentile_approx("__d", CORE, 10_000).alias("__reach")), "reach")
        centres = near.join(reach, group).where("__d <= __reach").groupBy(*group).agg(*_moments())
    size = sum((F.log(f"__l{i}{i}") for i in range(1, N)), F.log("__l00"))
    best = F.min_by(F.array(*CENTRE, *SPREAD), F.struct(size, "__start"))
    return stored(_factored(centres).groupBy("__pool", "__n").agg(best.alias("__e")), "cores")


def estimate_centres(measured: DataFrame, prior: int = 200, steps: int = 3) -> DataFrame:
    """Robust centre and spread of the measures for each language and source.

    A group's own estimate is drawn towards that of its language, and this towards that of all documents, as if
    ``prior`` documents spoke for the wider group: small groups follow it, large ones hardly. Only sums are moved.
    """
    name = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    pools = [name("lang", "source"), name("lang"), F.lit("")]
    values = [x.alias(n) for x, n in zip(_measures(), X, strict=True)]
    rows = stored(measured.select(F.explode(F.array(*pools)).alias("__pool"), *values), "measures")
    cores = _least_determinants(rows, steps)
    cells = measured.select("lang", "source").distinct().withColumns({f"__p{k}": pool for k, pool in enumerate(pools)})
    for k in range(len(pools)):
        cells = cells.join(cores.select(F.col("__pool").alias(f"__p{k}"), F.col("__n").alias(f"__n{k}"), F.col("__e").alias(f"__e{k}")), f"__p{k}")

    def drawn(k: int, wider: Column) -> Column:
        own = F.col(f"__n{k}") / (F.col(f"__n{k}") + prior)
        return F.zip_with(f"__e{k}", wider, lambda mine, theirs: own * mine + (1 - own) * theirs)

    cells = cells.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), drawn(0, drawn(1, F.col("__e2"))).alias("__e"))
    cells = cells.select("__lang", "__source", *[F.col("__e")[i].alias(c) for i, c in enumerate([*CENTRE, *SPREAD])])
    return stored(_factored(cells).drop(*SPREAD), "centres")


def _in_cell() -> Column:
    return F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))


def judge_quality(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with its text statistics, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; null languages and sources are groups of their own. A
    document is kept if it meets the fixed limits and its measures lie near the centre of its language and
    source, which documents that fail the limits don't influence. Every row is judged and returned once.
    """
    counted = with_text_statistics(docs).withColumn("base_failed", fails_limits())
    measured = stored(counted if keep_text else counted.drop("text"), "text-statistics")
    centres = estimate_centres(measured.where(~F.col("base_failed")))
    judged = (measured.withColumns(dict(zip(X, _measures(), strict=True))).join(centres, _in_cell(), "left")
              .withColumn("kept", ~F.col("base_failed") & (F.coalesce(_squared_distance(), F.lit(0.0)) <= CUTOFF)))
    return judged.select(*measured.columns, "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns as they are."""
    judged = judge_quality(docs.select("text", "lang", "source", F.struct(*docs.columns).alias("__row")), keep_text=False)
    return judged.where("kept").select("__row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and verdict for every document."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return judge_quality(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
