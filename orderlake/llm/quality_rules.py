"""Score document quality with weak supervision: labelling rules vote, and their accuracies are learned from agreement.

All per-document processing uses built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
)

from orderlake.llm.corpus import row_key, sanitize_text, exclude_by_key
from orderlake.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Caps the number of distinct vote patterns at 531,441 (3 ** 12), regardless of corpus size.
MAX_RULES = 12

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Letters, hyphens and apostrophes, with optional surrounding quotes or brackets and one trailing punctuation mark.
_PLAIN_WORD = r"""["(“«¿¡]?\p{L}[\p{L}\p{M}'’-]*+[")”»]?[.,;:!?]?["”]?"""


@dataclass(frozen=True)
class Rule:
    """A labelling rule that votes good or bad using SQL predicates on ``text_signals``, and otherwise abstains."""

    name: str
    good: str = "false"
    bad: str = "false"

    def vote(self) -> Column:
        return expr(
            f"CASE WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    Rule(
        "plain_words",
        "n_odd_words + n_stutters <= 0.2 * n_words",
        "n_odd_words + n_stutters > 0.35 * n_words",
    ),
    Rule(
        "letters",
        "n_non_letters <= 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule(
        "function_words",
        "n_short_words >= 0.12 * n_words",
        "n_short_words < 0.05 * n_words",
    ),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_shouted_words > 0.3 * n_words"),
    Rule("punctuation_runs", bad="n_punctuation_runs > 0.1 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    Rule("small_vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
    Rule("stuttering", bad="n_stutters > 0.3 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain (Ratner et al., 2016)."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        rule_count: int,
        max_steps: int = 200,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on document counts per vote pattern (votes are 1, 0 or -1).

        Estimates are smoothed with ten pseudo-counts at the initial values to stabilise rules that rarely vote.
        Accuracies and the class prior are clamped to at least 0.5 to prevent label switching.
        """
        model = initial = cls(0.5, (0.8,) * rule_count)

        def estimate_rate(successes: float, trials: float, prior_mean: float) -> float:
            return min(max((successes + 10 * prior_mean) / (trials + 10), 0.5), 0.999)

        for _ in range(max_steps):
            n_good = 0.0
            n_correct = [0.0] * rule_count
            n_votes = [0] * rule_count
            for votes, count in sorted(pattern_counts.items()):
                posterior = model.posterior(votes)
                n_good += count * posterior
                for i, vote in enumerate(votes):
                    if vote:
                        n_correct[i] += count * (
                            posterior if vote > 0 else 1 - posterior
                        )
                        n_votes[i] += count
            good_share = estimate_rate(
                n_good, sum(pattern_counts.values()), initial.good_share
            )
            previous = model
            model = cls(
                good_share,
                tuple(map(estimate_rate, n_correct, n_votes, initial.accuracies)),
            )
            if (
                math.dist(
                    (good_share, *model.accuracies),
                    (previous.good_share, *previous.accuracies),
                )
                < 1e-9
            ):
                break
        return model

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        weighted_votes = (
            vote * _logit(accuracy)
            for vote, accuracy in zip(votes, self.accuracies, strict=True)
        )
        return sum(weighted_votes, _logit(self.good_share))

    def posterior(self, votes: Sequence[int]) -> float:
        return 1 / (1 + math.exp(-self.log_odds(votes)))


def score_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``text_signals`` with ``base_failed``, the rules' ``votes``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that a document is good, under a ``LabelModel`` fitted without labels on
    the votes of all documents, so more accurate rules can outweigh a single negative vote. A document is ``kept`` if
    its quality is at least ``threshold`` and it passes the base filter: at least 20 words, with at most 30% of them
    in repeated passages.

    Null, empty and blank texts have all-zero signals and fail the base filter. Duplicate rows and ids are preserved
    and each contributes to the fit. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    with_votes = materialize(text_signals(documents)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    log_odds = LabelModel.fit(pattern_counts, len(rules)).log_odds(
        [col("votes")[i] for i in range(len(rules))]
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored = with_votes.withColumns(
        {"base_failed": base_failed, "quality": 1 / (1 + exp(-log_odds))}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving all input columns."""
    return exclude_by_key(
        documents,
        materialize(
            score_quality(documents, rules, threshold).filter("NOT kept").select("key")
        ),
    )


def text_signals(documents: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and counts over its full text. Words are split on ASCII whitespace."""
    tokenized = documents.select(row_key(), sanitize_text()).withColumns(
        {
            "words": regexp_extract_all("text", lit(r"\S+"), 0),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("hashes")),
        "n_stutters": expr(
            "size(filter(hashes, (hash, i) -> hash = get(hashes, i - 1)))"
        ),
        "n_non_letters": count_matches(r"[^\s\p{L}\p{M}]"),
        "n_odd_words": count_matches(rf"(?<!\S)(?!{_PLAIN_WORD}(?!\S))\S"),
        # Up to three lowercase letters followed by another word: a proxy for function words in many languages.
        "n_short_words": count_matches(r" \p{Ll}{1,3}+(?= \p{L})"),
        "n_shouted_words": count_matches(r"\p{Lu}{2,}"),
        "n_punctuation_runs": count_matches(r"[!?#*$%&|<>=~^]{2,}"),
    }
    signal_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return _with_repetition(tokenized).select("key", "key.doc_id", *signal_cols)


def _with_repetition(df: DataFrame) -> DataFrame:
    """Add ``hashes`` of the ``words``, and ``n_repeat_words``: the number of words covered by a repeated 8-gram.

    The 8-grams are hashed by prefix doubling and sorted only if there are duplicates, so the cost is near linear in
    text length. Arrays indexed inside a lambda are also referenced outside it; otherwise the optimizer would inline
    and recompute them for every element.
    """

    def double_ngrams(hash_col: str, n: int) -> str:
        return f"zip_with({hash_col}, slice({hash_col}, {n + 1}, size({hash_col})), (a, b) -> xxhash64(a, b))"

    column_exprs = {
        "hashes": "transform(words, word -> xxhash64(word))",
        "pairs": double_ngrams("hashes", 1),
        "fours": double_ngrams("pairs", 2),
        "windows": f"slice({double_ngrams('fours', 4)}, 1, greatest(size(fours) - 7, 0))",
        "by_hash": """IF(
            size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (hash, start) -> struct(hash AS hash, start AS start))))""",
        "starts": """sort_array(filter(
            by_hash, (this, i) -> this.hash IN (get(by_hash, i - 1).hash, get(by_hash, i + 1).hash)).start)""",
        "n_repeat_words": """aggregate(
            transform(starts, (start, i) -> least(8, get(starts, i + 1) - start)), 0, (sum, own) -> sum + own)""",
    }
    for name, expression in column_exprs.items():
        df = df.withColumn(name, expr(expression))
    return df


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
