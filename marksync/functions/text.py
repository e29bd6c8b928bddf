"""Text normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from card numbers: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\u000b\u000c"


def normalise_card(loyalty_id: Column) -> Column:
    """Card number upper-cased and trimmed; NULL for a missing or blank card."""
    card = F.upper(F.trim(loyalty_id, F.lit(WHITE_SPACE)))
    return F.when(card != F.lit(""), card)
