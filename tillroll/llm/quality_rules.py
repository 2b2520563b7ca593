"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects documents with too much of something.  Labelled documents
of a stratum (a language) decide how far each cutoff may go.  From the
laxest on, a cutoff is accepted while an exact binomial test shows that it
rejects at most a set share of good documents.  Testing stops at the first
failure, and the allowed error is divided among all rules and strata, so all
accepted cutoffs hold together.  Of those, the one that tells good from bad
best is used.  Without enough labels nothing can be shown, and a rule stays
off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

FALSE_REJECTION = 0.04  # most good documents of a stratum that all rules may reject
ERROR = 0.05  # chance that this does not hold somewhere
FALSE_COST = 20  # bad documents that must go for each good one lost

#: Cutoffs from the laxest to the strictest: a value above it rejects.
CUTOFFS = {
    "symbols_per_word": [4.0, 3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05],
    "capitals_per_letter": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1],
    "repeated_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05],
    "repeated_word_share": [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05],
}

BLANKS = r"[ \t-\r]+"


def _repeated_words(words: Column) -> Column:
    """Words within three-word windows that come at least twice.

    Windows are sorted by hash, so equal ones lie side by side.  The places
    of repeated windows, in order, each add the words not covered before.
    """
    begun = F.transform(words, lambda word, i: F.struct(
        F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place")))
    windows = F.sort_array(F.slice(begun, F.lit(1), F.size(words) - 2))  # the last two words begin none
    places = F.transform(F.array(windows), lambda w: F.sort_array(F.transform(
        F.filter(w, lambda x, i: F.get(w, i - 1)["hash"].eqNullSafe(x["hash"]) | F.get(w, i + 1)["hash"].eqNullSafe(x["hash"])),
        lambda x: x["place"])))[0]
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last"))
    covered = F.aggregate(places, start, lambda a, p: F.struct(
        (a["covered"] + F.least(F.lit(3), p - a["last"])).alias("covered"), p.alias("last")))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(covered["covered"])


def measure(text: Column | str) -> Column:
    """Counts of a whole text that the rules use, as one struct (NULL or blank text: zeros).

    ``n_words`` (runs between white space), ``word_chars``, ``n_symbols``,
    ``n_capitals``, ``n_lines`` with a word, ``n_dup_lines`` (equal to an
    earlier one) and ``n_repeat_words``.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\f\r", "    "))) > 0)
    number = lambda c: c.cast("long")
    # One-element arrays name the words and lines, so that they are split once.
    of_words = F.transform(F.array(words), lambda w: F.struct(
        number(F.size(w)).alias("n_words"), number(F.length(F.array_join(w, ""))).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))[0]
    of_lines = F.transform(F.array(lines), lambda x: F.struct(
        number(F.size(x)).alias("n_lines"), number(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))[0]
    return F.struct(of_words.alias("words"), of_lines.alias("lines"),
                    number(F.regexp_count(whole, F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
                    number(F.regexp_count(whole, F.lit(r"[A-Z]"))).alias("n_capitals"))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures``."""
    m = F.col("_measured")
    flat = F.struct(m["words"]["n_words"].alias("n_words"), m["words"]["word_chars"].alias("word_chars"),
                    m["n_symbols"].alias("n_symbols"), m["n_capitals"].alias("n_capitals"),
                    m["lines"]["n_lines"].alias("n_lines"), m["lines"]["n_dup_lines"].alias("n_dup_lines"),
                    m["words"]["n_repeat_words"].alias("n_repeat_words"))
    return docs.withColumn("_measured", measure(F.col(text))).withColumn("measures", flat).drop("_measured")


def rule_values() -> dict[str, Column]:
    """The value that each rule compares with its cutoff."""
    m = F.col("measures")
    over = lambda a, b: F.when(m[b] > 0, m[a] / m[b]).otherwise(0.0)
    return {"symbols_per_word": over("n_symbols", "n_words"), "capitals_per_letter": over("n_capitals", "word_chars"),
            "repeated_line_share": over("n_dup_lines", "n_lines"), "repeated_word_share": over("n_repeat_words", "n_words")}


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    m = F.col("measures")
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def binomial_tail(x: Column, n: Column, p: float) -> Column:
    """Exact chance of at most ``x`` hits in ``n`` tries that each hit with chance ``p``."""
    first = n * F.log1p(F.lit(-p))
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"))
    odds = F.log(F.lit(p / (1 - p)))
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), x), start, lambda a, i: F.when(i == 0, a).otherwise(F.struct(
        (a["log"] + F.log((n - i + 1) / i) + odds).alias("log"),
        (a["sum"] + F.exp(a["log"] + F.log((n - i + 1) / i) + odds)).alias("sum"))))
    return total["sum"]


def choose_cutoffs(labelled: DataFrame, stratum: str = "lang") -> DataFrame:
    """Cutoffs shown to be safe: ``stratum``, ``rule``, ``cutoff``.

    ``labelled`` has ``measures`` and ``quality`` (1 good, 0 bad, others
    ignored).  Documents that fail the base rule play no part.
    """
    values = F.array(*[F.struct(F.lit(rule).alias("rule"), value.alias("value"),
                                F.array(*map(F.lit, CUTOFFS[rule])).alias("cutoffs")) for rule, value in rule_values().items()])
    hits = (  # how many labelled documents are rejected from each cutoff on
        labelled.where(~base_failed() & F.col("quality").isin(0, 1))
        .select(F.coalesce(stratum, F.lit("")).alias("stratum"), "quality", F.inline(values))
        .withColumn("step", F.size(F.filter("cutoffs", lambda c: F.col("value") <= c)))
        .groupBy("stratum", "rule", "step").agg(F.count_if(F.col("quality") == 1).alias("good"),
                                                F.count_if(F.col("quality") == 0).alias("bad"))
    )
    steps = hits.select("stratum", "rule").distinct().join(F.broadcast(hits.sparkSession.createDataFrame(
        [(rule, step, cutoff) for rule, cutoffs in CUTOFFS.items() for step, cutoff in enumerate(cutoffs)],
        "rule string, step int, cutoff double")), "rule")
    of_rule = Window.partitionBy("stratum", "rule")
    so_far = of_rule.orderBy("step")
    all_of = hits.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"))
    tests = (
        steps.join(hits, ["stratum", "rule", "step"], "left").join(all_of, ["stratum", "rule"])
        .withColumn("false", F.coalesce(F.sum("good").over(so_far), F.lit(0)))
        .withColumn("caught", F.coalesce(F.sum("bad").over(so_far), F.lit(0)))
    )
    share = FALSE_REJECTION / len(CUTOFFS)
    strata = all_of.agg(F.count_distinct("stratum").alias("strata"))
    # More rejections than the allowed share can never pass; leaving them out keeps the sum short.
    chance = F.when(F.col("false") > share * F.col("n_good"), 1.0).otherwise(
        binomial_tail(F.col("false"), F.col("n_good"), share))
    failed = (chance > ERROR / (len(CUTOFFS) * F.col("strata"))).cast("int")
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - FALSE_COST * F.col("false") / F.greatest("n_good", F.lit(1))
    return (
        tests.join(F.broadcast(strata))  # one row
        .withColumn("failures", F.sum(failed).over(so_far)).where("failures = 0").withColumn("gain", gain)
        .groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff"), F.max("gain").alias("gain"))
        .where("gain > 0").select("stratum", "rule", "cutoff")
    )


def judge(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with ``measures``.

    ``labels`` has ``doc_id`` and ``quality``.  A document is kept if it passes
    the base rule and no accepted cutoff of its stratum rejects it.  The
    measures are used twice: read ``measured`` from a written table.  Documents
    with a NULL id have no label; a NULL stratum is a stratum of its own.
    """
    labelled = measured.select("doc_id", stratum, "measures").join(labels.select("doc_id", "quality"), "doc_id")
    # One row for each stratum and rule, and only strata with hundreds of labels have any.
    cutoffs = choose_cutoffs(labelled, stratum).collect()
    rejected = F.lit(False)
    for rule, value in rule_values().items():
        known = [item for row in cutoffs if row["rule"] == rule for item in (F.lit(row["stratum"]), F.lit(row["cutoff"]))]
        if known:
            cutoff = F.try_element_at(F.create_map(*known), F.coalesce(stratum, F.lit("")))
            rejected = rejected | F.coalesce(value > cutoff, F.lit(False))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
