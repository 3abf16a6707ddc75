"""Label model that combines noisy rule votes without ground-truth labels (Dawid and Skene, 1979).

A rule votes true for a good row, false for a bad one, and null to abstain. Each rule has two accuracies, one on good
rows and one on bad rows, which expectation-maximisation (EM) estimates from the agreement between rules. EM runs on the
counts of distinct vote patterns, of which there are at most ``3 ** len(rules)`` regardless of the number of rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exp, get, lit, when

from hazeline.workspace import materialize


class Accuracy(NamedTuple):
    on_good: float
    on_bad: float


# Initial estimates, also used as a prior worth _PRIOR_WEIGHT rows. They assume that a rule rarely rejects a good row
# and detects only some kinds of bad rows.
_INITIAL_ACCURACY = Accuracy(on_good=0.98, on_bad=0.4)
_INITIAL_GOOD_FRACTION = 0.8
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows and the accuracies of each rule, keyed by vote column."""

    good_share: float
    accuracies: Mapping[str, Accuracy]

    @classmethod
    def fit(
        cls,
        votes: DataFrame,
        rules: Sequence[str],
        tolerance: float = 1e-3,
        max_iterations: int = 50,
    ) -> Self:
        """Fit the model on all rows of the boolean columns ``rules``. Empty input returns the prior."""
        pattern_counts = materialize(
            votes.groupBy(*rules).agg(count("*").alias("_rows")).coalesce(1)
        )
        model = cls(_INITIAL_GOOD_FRACTION, dict.fromkeys(rules, _INITIAL_ACCURACY))
        for _ in range(max_iterations):
            previous = model
            model = model._improved(pattern_counts)
            if math.dist(previous._parameters(), model._parameters()) < tolerance:
                break
        return model

    def probability(self) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, (on_good, on_bad) in self.accuracies.items():
            # Clamp the weights at zero so that a worse-than-chance rule is ignored rather than inverted.
            positive_weight = max(math.log(on_good / (1 - on_bad)), 0.0)
            negative_weight = min(math.log((1 - on_good) / on_bad), 0.0)
            weight = get(lit([negative_weight, positive_weight]), col(rule).cast("int"))
            log_odds += coalesce(weight, lit(0.0))
        return 1 / (1 + exp(-log_odds))

    def _improved(self, pattern_counts: DataFrame) -> Self:
        """Run one EM iteration: weight each vote pattern's count by its posterior, then re-estimate the parameters."""
        weighted = pattern_counts.withColumn("_good", col("_rows") * self.probability())
        good_count = col("_good")
        bad_count = col("_rows") - col("_good")
        estimates = [_smoothed_ratio(good_count, col("_rows"), _INITIAL_GOOD_FRACTION)]
        for rule in self.accuracies:
            vote = col(rule).cast("int")
            has_vote = vote.isNotNull()
            on_good = _smoothed_ratio(
                good_count * vote, when(has_vote, good_count), _INITIAL_ACCURACY.on_good
            )
            on_bad = _smoothed_ratio(
                bad_count * (1 - vote),
                when(has_vote, bad_count),
                _INITIAL_ACCURACY.on_bad,
            )
            estimates.append(array(on_good, on_bad))
        good_share, *accuracies = weighted.agg(*estimates).first()
        return type(self)(
            good_share,
            {rule: Accuracy(*pair) for rule, pair in zip(self.accuracies, accuracies)},
        )

    def _parameters(self) -> list[float]:
        return [
            self.good_share,
            *(value for accuracy in self.accuracies.values() for value in accuracy),
        ]


def _smoothed_ratio(numerator: Column, denominator: Column, prior: float) -> Column:
    numerator_sum, denominator_sum = (
        coalesce(F.sum(counts), lit(0.0)) for counts in (numerator, denominator)
    )
    return (numerator_sum + _PRIOR_WEIGHT * prior) / (denominator_sum + _PRIOR_WEIGHT)
