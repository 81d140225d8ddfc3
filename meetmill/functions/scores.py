"""Search relevance scores, and upper bounds on them that can be computed without positions.

``weights`` is a string with one letter per hit of a lexeme in a call, ordered by position. ``hits`` is an array of
``(position, lexeme, weight)`` structs ordered by position, as built by :func:`hits_sql`.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Field weights for hits in the title, host, purpose and transcript, respectively.
WEIGHTS = {"A": 1.0, "B": 0.4, "C": 0.2, "D": 0.1}
# The sum of 1/j^2 over all j. Normalizing by it keeps a term's score below its maximum weight.
SERIES_LIMIT = 1.64493406685
# Hits further apart than this do not contribute to the proximity score.
MAX_DISTANCE = 100


def _weight_sql(letter: str) -> str:
    return (
        f"CASE {letter} "
        + " ".join(
            f"WHEN '{label}' THEN {weight}D" for label, weight in WEIGHTS.items()
        )
        + " END"
    )


def hits_sql() -> str:
    """Build SQL for the array of hits in one index row."""
    hit = f"struct(position, lexeme, {_weight_sql('letter')} AS weight)"
    return f"zip_with(positions, split(weights, ''), (position, letter) -> {hit})"


def frequency_score() -> Column:
    """Sum a row's ``weights``, scaling the j-th by 1/j^2. Most rows have a single hit and skip the aggregation."""
    contribution = f"{_weight_sql('letter')} / pow(before + 1, 2)"
    multi_hit_score = f"aggregate(transform(split(weights, ''), (letter, before) -> {contribution}), 0D, (total, one) -> total + one)"
    return expr(f"coalesce({_weight_sql('weights')}, {multi_hit_score})")


def proximity_score() -> Column:
    """Compute 1 - product(1 - closeness) over all pairs of ``hits`` with different lexemes.

    Positions are distinct, so each hit is only compared with the next ``MAX_DISTANCE`` hits, keeping the cost linear.
    """
    distance = "(hits[j].position - hit.position)"
    closeness = f"sqrt(hit.weight * hits[j].weight / (1.005D + 0.05D * exp({distance} / 1.5D - 2)))"
    is_scored_pair = f"hits[j].lexeme != hit.lexeme AND {distance} <= {MAX_DISTANCE}"
    candidate_indices = f"sequence(i, least(i + {MAX_DISTANCE}, size(hits) - 1))"
    hit_factor = f"aggregate({candidate_indices}, 1D, (product, j) -> if({is_scored_pair}, product * (1 - {closeness}), product))"
    factors = f"transform(hits, (hit, i) -> {hit_factor})"
    return expr(f"1 - aggregate({factors}, 1D, (product, factor) -> product * factor)")


def max_proximity_contribution() -> Column:
    """Bound the contribution of a row's ``weights`` to the proximity score. See :func:`proximity_upper_bound`."""
    adjacent_closeness = (1.005 + 0.05 * math.exp(1 / 1.5 - 2)) ** -0.5
    terms = (
        f"{math.sqrt(-math.log(1 - adjacent_closeness * weight))}D * (len(weights) - len(replace(weights, '{letter}')))"
        for letter, weight in WEIGHTS.items()
    )
    return expr(" + ".join(terms))


def proximity_upper_bound() -> Column:
    """Aggregate the ``reach`` column over a call's lexemes into an upper bound on its :func:`proximity_score`.

    ``reach`` holds each lexeme's :func:`max_proximity_contribution`. Closeness peaks for adjacent hits, where by the
    Cauchy-Schwarz inequality -ln(1 - closeness) is at most the product of their maximum contributions. Summing over
    all pairs of hits gives the sum of the pairwise products of the lexemes' ``reach`` values.
    """
    return expr("1 - exp((sum(reach * reach) - sum(reach) * sum(reach)) / 2)")
