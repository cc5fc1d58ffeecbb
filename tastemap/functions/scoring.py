"""Rating and score expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_rating(rating: Column) -> Column:
    """True when a rating is present: neither NULL nor NaN."""
    return rating.isNotNull() & ~F.isnan(rating)


def clean_rating(rating: Column) -> Column:
    """The rating with NaN turned into NULL."""
    return F.when(usable_rating(rating), rating)


def like_label(rating: Column, threshold: float) -> Column:
    """1 for a like (rating at or above the threshold), else 0."""
    return F.when(rating >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def normalized_strength(strength: Column) -> Column:
    """Map the 1-5 strength scale onto 0-1 without clipping."""
    return (strength.cast("double") - F.lit(1.0)) / F.lit(4.0)


def distance_score(pairs: Mapping[str, tuple[Column, Column]], weights: Mapping[str, float]) -> Column:
    """``1 / (1 + sqrt(sum_k w_k * (a_k - b_k)^2))`` over the named axes.

    ``pairs`` maps an axis name to the two values compared; an axis without a
    weight counts 0 and weights for unknown axes are ignored.
    """
    terms = []
    for axis, (a, b) in pairs.items():
        w = float(weights.get(axis, 0.0))
        diff = a - b
        terms.append(F.lit(w) * diff * diff)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.lit(1.0) / (F.lit(1.0) + F.sqrt(total))


def rank_key(score: Column) -> Column:
    """Score rounded to 9 places, so near-ties break on the item id."""
    return F.round(score, 9)
