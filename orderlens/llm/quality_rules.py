"""Quality filtering by a learned decision list over text statistics.

Each text is described by counts and ratios that Spark computes in one pass.
Sequential covering then learns rules for poor documents from labelled ones: a
rule grows by the threshold that gains most, is pruned on labelled rows kept
back for it, and the documents that it covers are set aside before the next
rule.  The result is an ordered list of threshold conjunctions, emitted as one
conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import with_fixed
from orderlens.session import reliable_checkpoint

#: White space between words: the space and the characters 9 to 13.
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS, MIN_WORDS, MAX_REPEATED_PERCENT = 5, 10, 20
#: What rules may test.
FEATURES = (
    "n_words",
    "mean_word_chars",
    "symbols_per_word",
    "marks_per_word",
    "upper_share",
    "digit_share",
    "distinct_word_share",
    "repeated_word_share",
    "dup_line_share",
    "words_per_line",
)
#: Candidate thresholds per feature, and conditions of a rule.
THRESHOLDS, MAX_CONDITIONS = 40, 3
#: A rule stays when it is this precise on rows kept back and covers so many labelled rows.
MIN_PRECISION, MIN_COVERED = 0.95, 5


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or else at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from (hash, position) pairs sorted by hash."""
    again = F.filter(
        windows,
        lambda w, i: F.coalesce(F.get(windows, i - 1)["h"] == w["h"], F.lit(False))
        | F.coalesce(F.get(windows, i + 1)["h"] == w["h"], F.lit(False)),
    )
    places = F.array_sort(F.transform(again, lambda w: w["i"]))
    start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words"))
    step = lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("words"))
    return F.aggregate(places, start, step, lambda a: a["words"])


def with_text_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the statistics of each whole text; a null text has no words.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the
    ratios in FEATURES.  Only built-in functions run.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    has_word = lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0
    df = with_fixed(
        df,
        _words=F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")),
        _lines=F.filter(F.split(text, "\n"), has_word),
        n_symbols=F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        _marks=F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")),
        _upper=F.regexp_count(text, F.lit(r"\p{Lu}")),
        _digits=F.regexp_count(text, F.lit("[0-9]")),
    )
    words = F.col("_words")
    window = lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW_WORDS)))
    df = with_fixed(
        df,
        _hashes=F.when(F.size(words) > WINDOW_WORDS, F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window)),
        _distinct=F.size(F.array_distinct(words)),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_words=F.size(words).cast("long"),
    )
    # Most texts repeat no window; only the others have theirs sorted.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    df = with_fixed(
        df, _windows=F.when(repeats, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    df = with_fixed(df, n_repeat_words=F.coalesce(_repeated_words(F.col("_windows")), F.lit(0)).cast("long"))
    share = lambda x, y: F.coalesce(F.col(x) / F.nullif(F.col(y).cast("double"), F.lit(0.0)), F.lit(0.0))
    df = with_fixed(
        df,
        mean_word_chars=share("word_chars", "n_words"),
        symbols_per_word=share("n_symbols", "n_words"),
        marks_per_word=share("_marks", "n_words"),
        upper_share=share("_upper", "word_chars"),
        digit_share=share("_digits", "word_chars"),
        distinct_word_share=share("_distinct", "n_words"),
        repeated_word_share=share("n_repeat_words", "n_words"),
        dup_line_share=F.coalesce(F.col("n_dup_lines") / F.nullif(F.size("_lines").cast("double"), F.lit(0.0)), F.lit(0.0)),
        words_per_line=F.coalesce(F.col("n_words") / F.nullif(F.size("_lines").cast("double"), F.lit(0.0)), F.lit(0.0)),
    )
    return df.drop("_words", "_lines", "_marks", "_upper", "_digits", "_hashes", "_distinct", "_windows")


def base_failed() -> Column:
    """Too short, or more than a fifth of its words stand in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """FOIL's information gain of narrowing a rule to ``bad`` and ``good`` rows."""
    if not bad:
        return -math.inf
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


class _Learner:
    """Grows and prunes rules from counts that Spark takes over the labelled rows."""

    def __init__(self, rows: DataFrame):
        cuts = rows.agg(*(F.percentile_approx(f, [i / THRESHOLDS for i in range(THRESHOLDS + 1)], 1000).alias(f) for f in FEATURES)).first()
        self.cuts = {f: sorted(set(cuts[f] or [])) for f in FEATURES}
        self.rows = reliable_checkpoint(rows.select("*", *(self.bin_of(f).alias(f"{f}_bin") for f in FEATURES)))

    def bin_of(self, feature: str) -> Column:
        """How many of the feature's thresholds lie below its value."""
        cuts = F.array(*(F.lit(float(c)) for c in self.cuts[feature])).cast("array<double>")
        return F.size(F.filter(cuts, lambda cut: cut < F.col(feature)))

    def counts(self, rows: DataFrame) -> tuple[int, int]:
        total = rows.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
        return total[0], total[1] - total[0]

    def best_condition(self, rows: DataFrame, bad: int, good: int) -> tuple[float, Condition | None, int, int]:
        """The threshold with the largest gain, from one histogram of all features."""
        pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("f"), F.col(f"{f}_bin").alias("bin")) for f in FEATURES)))
        table = rows.select("bad", pairs.alias("p")).groupBy("p.f", "p.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
        found = {(r.f, r.bin): (r.bad, r.n - r.bad) for r in table.collect()}
        best: tuple[float, Condition | None, int, int] = (0.0, None, bad, good)
        for f in FEATURES:
            b = g = 0
            for i, cut in enumerate(self.cuts[f]):
                more = found.get((f, i), (0, 0))
                b, g = b + more[0], g + more[1]
                for above, x, y in ((False, b, g), (True, bad - b, good - g)):
                    gain = _gain(x, y, bad, good)
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(f, above, float(cut)), x, y)
        return best

    def grow(self, rows: DataFrame) -> Rule:
        rule: Rule = ()
        bad, good = self.counts(rows)
        while bad and good and len(rule) < MAX_CONDITIONS:
            _, condition, bad, good = self.best_condition(rows, bad, good)
            if condition is None:
                break
            rule, rows = (*rule, condition), rows.where(condition.column())
        return rule

    def prune(self, rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
        """The shortest beginning of the rule that is most precise on the rows kept back."""
        parts = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = rows.agg(
            *(F.coalesce(F.sum(F.when(_holds(p), F.col("bad"))), F.lit(0)) for p in parts), *(F.count(F.when(_holds(p), 1)) for p in parts)
        ).first()
        scored = [(p, sums[k], sums[len(parts) + k] - sums[k]) for k, p in enumerate(parts)]
        return max(scored, key=lambda x: ((x[1] + 1) / (x[1] + x[2] + 2), -len(x[0])))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that cover poor documents, in the order in which they apply.

    ``labelled`` has the FEATURES, ``bad`` (1 for a poor document, else 0) and
    ``held`` (rows kept back for pruning).  Without labelled rows of both kinds
    there are no rules.
    """
    learner = _Learner(labelled)
    left, rules = learner.rows, []
    # Every rule takes labelled rows away, so the list ends with the poor documents that rules can tell.
    while rule := learner.grow(left.where("not held")):
        rule, bad, good = learner.prune(rule, left.where("held"))
        if bad < MIN_COVERED or bad / (bad + good) < MIN_PRECISION:
            break
        rules.append(rule)
        left = left.where(~_holds(rule))
    return rules


def keeps(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression: false where a rule applies, true where none does."""
    decision = F.when(base_failed(), False)
    for rule in rules:
        decision = decision.when(_holds(rule), False)
    return decision.otherwise(True)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the statistics of each text; other columns are ignored."""
    return with_text_statistics(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).drop("text")


def rules_from_labels(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from the documents whose ``quality`` label is 1 (good) or 0 (poor).

    Documents that fail the base rules are judged already and teach nothing.
    """
    labelled = statistics.where(~base_failed()).join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    return learn_rules(
        labelled.select(*FEATURES, (1 - F.col("quality")).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document: base_failed and kept.

    A null or empty text has no words and fails.  Null and repeated ids are
    kept as they are.  Without labels only the base rules apply.
    """
    statistics = reliable_checkpoint(text_statistics(docs, id_col, text_col))
    rules = rules_from_labels(statistics, labels)
    return statistics.withColumns({"base_failed": base_failed(), "kept": keeps(rules)})
