"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner and others, 2016).

Every rule votes for or against a text, or abstains. Expectation-maximisation learns from their agreement, without
labels, how accurate each is on good texts and on bad ones. A text is then judged by its posterior probability, so a
single unreliable rule can't reject it. The texts are read once, by built-in functions only.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    call_function,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from martwright.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    text_or_empty,
    exclude_documents,
)
from martwright.llm.expressions import let
from martwright.storage.scratch import materialize

log = logging.getLogger(__name__)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The model is fitted on the counts of the vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12
# The beliefs that estimates start from, each weighing as much as a few texts: the share of good texts, and the chances
# that a vote is right, withheld or wrong.
PRIOR_GOOD_SHARE = 0.8
PRIOR_CHANCES = {1: 0.45, 0: 0.5, -1: 0.05}
PRIOR_WEIGHT = 2
VOTES = GOOD, ABSTAIN, BAD = 1, 0, -1
TOLERANCE, MAX_ITERATIONS = 1e-7, 5000

# What is counted in a text besides its words and lines.
COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_mark_runs": r"[!?#*$%&|<>]{2,}",
    "n_sentence_ends": r"[.!?](?<=\p{L}.)(?!\S)",
    "n_letterless_words": r"\s[^\s\p{L}]++(?!\S)",
    "n_odd_words": r"[^\s\p{L}\p{M}.,'’-](?:(?<![!?;:])|\S)\S*",
}


@dataclass(frozen=True)
class LabelingRule:
    """Two SQL conditions on the columns of ``text_statistics``. If neither holds, the rule abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    @property
    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabelingRule("shouting", bad="n_capital_runs > 0.3 * n_words"),
    LabelingRule("runs_of_marks", bad="n_mark_runs > 0.1 * n_words"),
    LabelingRule("letterless_words", bad="n_letterless_words > 0.2 * n_words"),
    LabelingRule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("stutter", bad="n_stutters > 0.2 * n_words"),
    LabelingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    LabelingRule(
        "vocabulary",
        bad="n_distinct_words < pow(n_words, 0.75)",
        good="n_distinct_words > pow(n_words, 0.85)",
    ),
    LabelingRule(
        "plain_words",
        bad="n_odd_words > 0.25 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    LabelingRule(
        "sentences",
        bad="n_words > 100 * (n_sentence_ends + 1)",
        good="n_words < 30 * n_sentence_ends",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and by (rule number, truth, vote) the chance that the rule votes so on such a text."""

    good_share: float
    chances: Mapping[tuple[int, int, int], float]

    def accuracy(self, rule: int) -> float:
        """How often the rule is right when it votes."""
        shares = {GOOD: self.good_share, BAD: 1 - self.good_share}
        right = sum(
            share * self.chances[rule, truth, truth] for truth, share in shares.items()
        )
        wrong = sum(
            share * self.chances[rule, truth, -truth] for truth, share in shares.items()
        )
        return right / (right + wrong)

    def evidence(self, rule: int, vote: int) -> float:
        """What a vote adds to the log odds of a good text.

        Only objections count against a text. That keeps the classes from swapping their meanings, and a corpus
        without junk from being split in two.
        """
        weight = math.log(
            self.chances[rule, GOOD, vote] / self.chances[rule, BAD, vote]
        )
        return min(weight, 0.0) if vote == BAD else max(weight, 0.0)

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Sequence[int]) -> float:
        return 1 / (
            1
            + math.exp(
                -self.prior_log_odds - sum(starmap(self.evidence, enumerate(votes)))
            )
        )


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """One row per input row: its ``text_statistics``, ``objections``, ``p_quality``, ``base_failed`` and ``kept``.

    ``objections`` names the rules that voted against the text. ``base_failed`` marks texts of under 20 words, null
    and empty ones included, and those of which over 30% is repetition. They go whatever the rules say; the others
    are kept if ``p_quality`` reaches the threshold. Rows with a null or repeated id are judged like any other, and
    an empty table gives an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    statistics = materialize(compute_text_statistics(docs))
    patterns = (
        statistics.groupBy(array([rule.vote for rule in rules])).count().collect()
    )
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in patterns}, len(rules)
    )
    log.info(
        "Estimated accuracies: %s",
        {rule.name: round(model.accuracy(no), 4) for no, rule in enumerate(rules)},
    )
    evidence = [
        lit([model.evidence(no, vote) for vote in VOTES])[GOOD - rule.vote]
        for no, rule in enumerate(rules)
    ]
    words = col("n_words")
    judged = statistics.withColumns(
        {
            "objections": array_compact(
                array([when(rule.vote == BAD, rule.name) for rule in rules])
            ),
            "p_quality": 1 / (1 + exp(-model.prior_log_odds - sum(evidence))),
            "base_failed": (words < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * words),
        }
    )
    return judged.withColumn(
        "kept", ~col("base_failed") & (col("p_quality") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Those ``distinct_documents`` that ``score_quality`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, score_quality(docs, rules, threshold).where("NOT kept")
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """The counts that rules can use, beside ``doc_id``. Words are separated by ASCII white space."""
    parts = docs.select("doc_id", text_or_empty()).withColumns(
        {
            "words": array_remove(
                split(regexp_replace("text", r"[\x09-\x0D]", " "), " "), ""
            ),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_distinct_words": F.size(array_distinct("words")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_stutters": F.size(
            F.filter("words", lambda word, index: word == get("words", index - 1))
        ),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
    }
    spaced = concat(lit(" "), "text")
    counts |= {
        name: regexp_count(spaced, lit(pattern))
        for name, pattern in COUNTED_PATTERNS.items()
    }
    return parts.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
) -> LabelModel:
    """Expectation-maximisation over the number of texts with each pattern of votes."""
    cells = list(product(range(rule_count), (GOOD, BAD), VOTES))
    model = prior = LabelModel(
        PRIOR_GOOD_SHARE, {cell: PRIOR_CHANCES[cell[1] * cell[2]] for cell in cells}
    )
    for _ in range(MAX_ITERATIONS):
        texts, cast = Counter(), Counter()
        for votes, count in sorted(pattern_counts.items()):
            good = model.posterior(votes)
            for truth, expected in ((GOOD, count * good), (BAD, count * (1 - good))):
                texts[truth] += expected
                cast.update(
                    {(rule, truth, vote): expected for rule, vote in enumerate(votes)}
                )
        chances = {
            cell: _estimate_probability(cast[cell], texts[cell[1]], prior.chances[cell])
            for cell in cells
        }
        before, model = model, LabelModel(
            _estimate_probability(texts[GOOD], texts.total(), prior.good_share), chances
        )
        if all(abs(chances[cell] - before.chances[cell]) < TOLERANCE for cell in cells):
            return model
    log.warning(
        "The accuracies of the rules were still changing after %d iterations",
        MAX_ITERATIONS,
    )
    return model


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice."""
    size = lit(REPEAT_WINDOW)

    def covered(starts: Column) -> Column:
        added = transform(
            starts, lambda start, index: least(start - get(starts, index - 1), size)
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    def count(windows: Column) -> Column:
        all_differ = F.size(array_distinct(windows)) == F.size(windows)
        return when(all_differ, 0).otherwise(
            let(_find_duplicate_indices(windows), covered)
        )

    return let(_hash_windows(words), count)


def _hash_windows(words: Column) -> Column:
    """A 64-bit hash of every window, made from those of its pairs of words."""

    def from_pairs(pairs: Column) -> Column:
        def window(first: Column, start: Column) -> Column:
            return xxhash64(
                first, *(pairs[start + step] for step in range(2, REPEAT_WINDOW, 2))
            )

        return transform(
            F.slice(pairs, 1, greatest(F.size(pairs) - REPEAT_WINDOW + 1, lit(0))),
            window,
        )

    return let(
        transform(words, lambda word, index: xxhash64(word, get(words, index + 1))),
        from_pairs,
    )


def _find_duplicate_indices(hashes: Column) -> Column:
    """The indices of the hashes that occur twice. They are sorted with their index in place of their last digits."""
    count = F.size(hashes)

    def with_index(value: Column, index: Column) -> Column:
        return call_function("div", shiftright(value, 1), count) * count + index

    def twins(order: Column) -> Column:
        def has_twin(place: Column, rank: Column) -> Column:
            return hashes[place].isin(
                hashes[get(order, rank - 1)], hashes[get(order, rank + 1)]
            )

        return F.filter(order, has_twin)

    order = transform(
        sort_array(transform(hashes, with_index)),
        lambda key: pmod(key, count).cast("int"),
    )
    return sort_array(let(order, twins))


def _estimate_probability(hits: float, trials: float, belief: float) -> float:
    return (hits + PRIOR_WEIGHT * belief) / (trials + PRIOR_WEIGHT)
