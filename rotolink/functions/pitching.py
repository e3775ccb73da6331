"""Per-line pitching derivations: innings, quality starts, hold candidacy, game date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Baseball innings notation: the tenths digit counts outs, and one and two outs
# are credited as these fractions of an inning.
ONE_OUT = "0.33"
TWO_OUTS = "0.66"

# Game date text such as "Apr 1, 2026" or "Apr 01, 2026".
GAME_DATE_FORMAT = "MMM d, yyyy"


def innings(ip: Column) -> Column:
    """Convert ``IP`` notation to innings as DECIMAL(6,2); NULL stays NULL.

    Kept in decimal so sums are exact and independent of row order.
    """
    notation = ip.cast("decimal(7,1)")
    whole = F.floor(notation).cast("decimal(6,2)")
    tenths = (notation * 10 % 10).cast("int")
    fraction = (
        F.when(tenths == 1, F.lit(ONE_OUT).cast("decimal(6,2)"))
        .when(tenths == 2, F.lit(TWO_OUTS).cast("decimal(6,2)"))
        .otherwise(F.lit(0).cast("decimal(6,2)"))
    )
    return (whole + fraction).cast("decimal(6,2)")


def quality_start(ip: Column, er: Column) -> Column:
    """1 when at least six innings with at most three earned runs, else 0 (also for NULLs)."""
    return F.when((ip >= 6) & (er <= 3), F.lit(1)).otherwise(F.lit(0))


def hold_candidate(gs: Column, w: Column, sv: Column, ip: Column) -> Column:
    """1 for a relief outing of at least one out with no win and no save recorded.

    "No win" and "no save" are NULL; a literal 0 rules the line out.
    """
    cond = (gs == 0) & sv.isNull() & w.isNull() & (ip >= 0.1)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def game_date(date_text: Column) -> Column:
    """Parse the game date strictly; any other text gives NULL."""
    return F.try_to_date(date_text, GAME_DATE_FORMAT)
