"""Quality rules as weak supervision, using only built-in Spark functions.

Each rule votes for a document, votes against it, or abstains. Expectation-maximisation (EM) estimates each
rule's accuracy on good and on bad documents without labels: see Dawid and Skene, "Maximum likelihood
estimation of observer error-rates" (1979). Documents are then filtered on their posterior probability of being
good, so a rule that often votes against documents the other rules accept cannot reject one on its own.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.functions.tokens import tokens
from tallypath.llm.columns import bind_once, text_or_empty, unnest_columns, nest_columns

# Fitting collects the distinct vote patterns to the driver, and each rule can triple their number.
MAX_RULES = 12
MAX_ITERATIONS, TOLERANCE = 200, 1e-7
# Priors, weighted as a pseudo-count of `PRIOR_WEIGHT` documents: most documents are good, rules rarely vote
# against good ones, and any single rule misses most kinds of bad ones.
PRIOR_WEIGHT = 20
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.995
PRIOR_ON_BAD = 0.3


class Rule(NamedTuple):
    """A labelling function of two SQL predicates over a document's metrics. It abstains if neither holds."""

    name: str
    objects: str
    approves: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.objects), -1).when(F.expr(self.approves), 1).otherwise(0)
        )


RULES = (
    Rule("length", "n_words < 50", "n_words >= 100"),
    Rule(
        "word length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "real words",
        "n_letterless_words > 0.3 * n_words",
        "n_letterless_words < 0.1 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.2 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations > 0.3 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words < 1.5 * sqrt(n_words)",
        "n_distinct_words > 5 * sqrt(n_words)",
    ),
    Rule(
        "repeated phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.3 * n_words",
    ),
    Rule(
        "repeated lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the rules. All cover the full text and are zero for null or empty text.

    - `n_words`, `n_distinct_words`, `n_letterless_words`: tokens split on ASCII whitespace;
    - `word_chars`, `n_letters`, `n_capitals`, `n_exclamations`, and `n_symbols` for `#*$%&|<>`: code points;
    - `n_lines`: non-blank lines, and `n_dup_lines`: those that duplicate an earlier line;
    - `n_repeat_words`: words in a trigram that occurs more than once, including its first occurrence.
    """
    text = text_or_empty("row.text")

    def build_metrics(words: Column, lines: Column, rare_chars: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(rare_chars, f"[^{char_class}]+", ""))

        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letterless_words": F.regexp_count(
                F.concat(F.lit(" "), text), F.lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "word_chars": word_chars,
            "n_letters": word_chars - F.length(rare_chars) + count_chars(r"\p{L}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_exclamations": count_chars("!"),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    parsed_text = F.struct(
        tokens(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Strip lowercase letters and whitespace first, so the rare character counts scan a much shorter string.
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("unusual"),
    )
    metrics = F.transform(
        F.array(parsed_text),
        lambda x: build_metrics(x["words"], x["lines"], x["unusual"]),
    )
    # A generator is evaluated once per row, whereas a projection would be inlined into every filter that uses it.
    metrics_df = nest_columns(docs).select("row", F.inline_outer(metrics))
    return unnest_columns(
        metrics_df, **{name: F.col(name) for name in metrics_df.columns[1:]}
    )


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    rules: Sequence[Rule]
    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    @classmethod
    def fit(cls, metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> "LabelModel":
        """Estimate rule accuracies from the votes on all rows, including duplicates. An empty input returns the priors.

        A single aggregation counts the documents per vote pattern, which is a sufficient statistic for the estimates.
        """
        if len(rules) > MAX_RULES:
            raise ValueError(f"At most {MAX_RULES} rules can vote.")
        votes = F.array(*(rule.vote() for rule in rules)).alias("votes")
        pattern_counts = sorted(metrics_df.groupBy(votes).count().collect())
        model = cls(
            rules,
            PRIOR_GOOD_SHARE,
            [PRIOR_ON_GOOD] * len(rules),
            [PRIOR_ON_BAD] * len(rules),
        )
        for _ in range(MAX_ITERATIONS):
            previous = model
            model = model._improved(pattern_counts)
            accuracy_pairs = zip(
                [*previous.on_good, *previous.on_bad], [*model.on_good, *model.on_bad]
            )
            if all(abs(old - new) < TOLERANCE for old, new in accuracy_pairs):
                break
        return model

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metric columns."""
        logit = F.lit(_logit(self.good_share))
        for rule, log_ratios in zip(self.rules, self._evidence()):
            logit += F.lit([log_ratios[-1], 0.0, log_ratios[1]])[rule.vote() + 1]
        return 1 / (1 + F.exp(-logit))

    def _evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio per vote. A rule no better than chance is ignored, not inverted."""
        return [
            {
                1: max(0.0, math.log(good_acc / (1 - bad_acc))),
                0: 0.0,
                -1: min(0.0, math.log((1 - good_acc) / bad_acc)),
            }
            for good_acc, bad_acc in zip(self.on_good, self.on_bad)
        ]

    def _improved(
        self, pattern_counts: Sequence[tuple[list[int], int]]
    ) -> "LabelModel":
        log_ratios = self._evidence()
        good_counts = []
        bad_counts = []
        for votes, count in pattern_counts:
            logit = _logit(self.good_share) + sum(
                rule_ratios[vote] for rule_ratios, vote in zip(log_ratios, votes)
            )
            good_counts.append(count / (1 + math.exp(-logit)))
            bad_counts.append(count - good_counts[-1])

        def smooth_rate(successes: float, total: float, prior: float) -> float:
            return (successes + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT)

        def estimate_accuracies(
            weights: list[float], correct_vote: int, prior: float
        ) -> list[float]:
            vote_totals = [{1: 0.0, 0: 0.0, -1: 0.0} for _ in self.rules]
            for (votes, _), weight in zip(pattern_counts, weights):
                for totals, vote in zip(vote_totals, votes):
                    totals[vote] += weight
            return [
                smooth_rate(totals[correct_vote], totals[1] + totals[-1], prior)
                for totals in vote_totals
            ]

        good_share = smooth_rate(
            sum(good_counts), sum(good_counts) + sum(bad_counts), PRIOR_GOOD_SHARE
        )
        return LabelModel(
            self.rules,
            good_share,
            estimate_accuracies(good_counts, 1, PRIOR_ON_GOOD),
            estimate_accuracies(bad_counts, -1, PRIOR_ON_BAD),
        )


def with_quality_verdicts(
    metrics_df: DataFrame,
    model: LabelModel,
    min_words: int = 50,
    max_repeat_pct: int = 50,
) -> DataFrame:
    """Add the `quality` (posterior probability), `base_failed` and `kept` columns.

    A document always fails if it has fewer than `min_words` words, or more than `max_repeat_pct` percent of them
    are in repeated trigrams. Otherwise it is kept if its quality is at least 0.5.
    """
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_pct} * n_words"
    )
    scored_df = metrics_df.withColumns(
        {"quality": model.probability(), "base_failed": base_failed}
    )
    return scored_df.withColumn("kept", F.expr("NOT base_failed AND quality >= 0.5"))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting by hash is cheap, so only hash matches are compared as text."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(
        start_words,
        lambda _, start: F.shiftleft(F.xxhash64(*get_trigram(start)), 32) + start,
    )
    candidates = _filter_duplicate_items(
        hashes, lambda packed: F.shiftright(packed, 32)
    )
    starts = _filter_duplicate_items(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["window"]
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort order."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(F.sort_array(items), keep_duplicates)
