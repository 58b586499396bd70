"""Column expressions for the text around a hit. Hits must have been extracted with context."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartsift.functions.expressions import contains_any

NEGATION_CUES = ("denies", "no sign of", "negative for", "without")
# Number of characters before a hit to search for a negation cue.
NEGATION_CONTEXT = 40


def snippet() -> Column:
    """Concatenate a hit's capture with its surrounding context."""
    return F.concat("precontext", "capture", "postcontext")


def is_negated(cues: Sequence[str] = NEGATION_CUES) -> Column:
    """Return whether the hit's precontext contains a negation cue with no period after it."""
    return contains_any(F.lower(F.substring_index("precontext", ".", -1)), cues)
