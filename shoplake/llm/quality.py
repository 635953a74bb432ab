"""Quality filtering by weak supervision.

Simple rules look at a document and vote "good", "bad" or not at all.  No rule decides
alone.  Expectation-maximisation estimates, without any labels, how often each rule votes
what for good and for bad documents; a document's posterior probability of being good
then weighs all its votes.

Everything about a text is computed with column expressions.  The fitting step sees only
how many documents share each combination of votes: at most 3 to the number of rules
rows, whatever the size of the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.columns import let
from shoplake.llm.storage import materialize
from shoplake.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
WINDOW = 3

# (name, measure, bad at or above, good at or below); in between a rule abstains.  A rule
# whose last number is NEVER can only find fault.  Measures are SQL over text_measures().
NEVER = -1.0
RULES = (
    ("symbols", "quality.n_symbols / quality.n_words", 0.3, 0.05),
    ("not_letters", "1 - quality.n_letters / quality.word_chars", 0.1, 0.05),
    ("word_length", "abs(quality.word_chars / quality.n_words - 5.5)", 2.0, 1.2),
    ("sentences", "abs(ln((quality.n_stops + 0.1) * 12 / quality.n_words))", 2.5, 1.5),
    ("shouting", "quality.n_capitals / quality.word_chars", 0.5, NEVER),
    ("exclamations", "quality.n_exclamations / quality.n_words", 0.2, NEVER),
    ("repeated_lines", "quality.n_dup_lines / quality.n_lines", 0.4, NEVER),
    ("repeated_words", "quality.n_repeat_words / quality.n_words", 0.4, NEVER),
)


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in ``window``-word stretches found twice or more in ``words``."""

    def hashes(ws: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(ws) - window)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(ws, i + k) for k in range(window))))

    def positions(sorted_places: Column) -> Column:
        same = lambda e, k: F.get(sorted_places, k)["h"] == e["h"]
        kept = F.filter(sorted_places, lambda e, k: F.coalesce(same(e, k - 1), F.lit(False))
                        | F.coalesce(same(e, k + 1), F.lit(False)))
        return F.array_sort(F.transform(kept, lambda e: e["i"]))

    def covered(starts: Column) -> Column:
        # Each start adds the words up to the next one, at most a whole window.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
            lambda a, p: F.struct((p + window).alias("end"),
                                  (a["n"] + p + window - F.greatest(p, a["end"])).alias("n")),
            lambda a: a["n"])

    def count(hs: Column) -> Column:
        placed = F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return (F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long"))
                .otherwise(covered(let(F.array_sort(placed), positions))))

    return let(words, lambda ws: F.when(F.size(ws) <= window, F.lit(0).cast("long"))
                .otherwise(let(hashes(ws), count)))


def text_measures(text: Column) -> Column:
    """Counts that the rules use, as one struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    without = lambda t, pattern: F.length(t) - F.length(F.regexp_replace(t, pattern, ""))

    def measures(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        words = F.array_remove(F.split(t, SPACE), "")
        return F.struct(
            words.alias("words"), lines.alias("lines"),
            without(t, SYMBOLS).cast("long").alias("n_symbols"),
            without(t, r"\p{L}+").cast("long").alias("n_letters"),
            without(t, r"\p{Lu}+").cast("long").alias("n_capitals"),
            without(t, "!+").cast("long").alias("n_exclamations"),
            without(t, r"\.+").cast("long").alias("n_stops"))

    return let(let(text, measures), lambda m: F.struct(
        F.size(m["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(m["words"], "")).cast("long").alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        (F.size(m["lines"]) - F.size(F.array_distinct(m["lines"]))).cast("long").alias("n_dup_lines"),
        repeated_window_words(m["words"]).alias("n_repeat_words"),
        F.size(m["lines"]).cast("long").alias("n_lines"),
        m["n_letters"].alias("n_letters"),
        m["n_capitals"].alias("n_capitals"), m["n_exclamations"].alias("n_exclamations"), m["n_stops"].alias("n_stops")))


def _votes() -> list[Column]:
    """Each rule's vote on ``quality``: 1 good, -1 bad, 0 abstains (also without words)."""
    votes = []
    for _, measure, bad, good in RULES:
        value = F.expr(measure)
        votes.append(F.when(F.col("quality.n_words") == 0, F.lit(0)).when(value >= bad, F.lit(-1))
                     .when(value <= good, F.lit(1)).otherwise(F.lit(0)))
    return votes


def fit_rules(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Estimate rule accuracies from counts of vote combinations.

    Returns the log-odds of a good document before any vote, and per rule the log-odds
    that its votes 1 and -1 add; abstaining says nothing.  The first guess is the share of
    good votes.  Every estimate is smoothed by one imagined document per vote.
    """
    belief = {p: (1 + sum(v > 0 for v in p)) / (2 + sum(v > 0 for v in p) + 3 * sum(v < 0 for v in p))
              for p in patterns}
    prior, weights = 0.0, [{-1: 0.0, 1: 0.0} for _ in RULES]
    for _ in range(rounds):
        good = sum(n * belief[p] for p, n in patterns.items())
        prior = math.log((good + 1) / (sum(patterns.values()) - good + 1))
        for k, weight in enumerate(weights):
            in_good, in_bad = {-1: 1.0, 1: 1.0}, {-1: 1.0, 1: 1.0}
            for p, n in patterns.items():
                if p[k]:
                    in_good[p[k]] += n * belief[p]
                    in_bad[p[k]] += n * (1 - belief[p])
            for vote in weight:
                weight[vote] = math.log(in_good[vote] / sum(in_good.values())
                                        / (in_bad[vote] / sum(in_bad.values())))
        new = {p: _logistic(prior + sum(w[v] for w, v in zip(weights, p) if v)) for p in patterns}
        moved = max((abs(new[p] - belief[p]) for p in new), default=0.0)
        belief = new
        if moved < 1e-6:
            break
    return prior, weights


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def judge_quality(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None,
                  least: float = 0.5) -> DataFrame:
    """Add a ``quality`` struct to the ``carry`` columns (default: all) of ``docs``.

    It holds the measures, the ``posterior`` probability of being good, ``base_failed``
    (fewer than 50 words, or over half of them in repeated three-word stretches) and
    ``kept`` (not failed, and the posterior is at least ``least``).  One row per input
    row; a null or blank text has no words and fails.  A column named ``quality`` in
    ``docs`` is replaced.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c != "quality"]
    judged = materialize(
        docs.select(*(F.col(f"`{c}`") for c in carry), text_measures(F.col(text_col)).alias("quality")),
        "quality")
    patterns = {tuple(r["votes"]): r["count"]
                for r in judged.groupBy(F.array(*_votes()).alias("votes")).count().collect()}
    prior, weights = fit_rules(patterns)
    score = F.lit(prior)
    for vote, weight in zip(_votes(), weights):
        score += F.when(vote == 1, F.lit(weight[1])).when(vote == -1, F.lit(weight[-1])).otherwise(F.lit(0.0))
    failed = ((F.col("quality.n_words") < MIN_WORDS)
              | (100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words")))
    posterior = 1 / (1 + F.exp(-score))
    return judged.withColumn("quality", F.struct(
        F.col("quality.*"), posterior.alias("posterior"), failed.alias("base_failed"),
        (~failed & (posterior >= least)).alias("kept")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures and the verdict of the voting rules for every document."""
    docs = read_table(spark, sf_dir, "documents")
    return judge_quality(docs, carry=["doc_id"]).select(
        "doc_id", *(f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "posterior")))
