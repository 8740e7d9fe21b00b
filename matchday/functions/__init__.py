"""Column expressions used across the jobs."""

from matchday.functions.names import clean_label, fold_accents, odds_name_key
from matchday.functions.poisson import (
    handicap_parts,
    scoring_rate,
    with_outcome_probabilities,
    with_power_rating,
)

__all__ = [
    "clean_label",
    "fold_accents",
    "handicap_parts",
    "odds_name_key",
    "scoring_rate",
    "with_outcome_probabilities",
    "with_power_rating",
]
