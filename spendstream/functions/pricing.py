"""Money arithmetic and the loyalty tier rule.

Money is 32-bit float throughout, as in the records the jobs exchange. Spark
widens ``int * float`` to double, which would turn 6 x 2.99 into
17.94000005722046; converting the quantity to float first keeps the product
in 32 bits and gives 17.94.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier thresholds on a user's running spend: strictly above each bound.
LOYALTY_FLOOR = 1000.0
SILVER_ABOVE = 5000.0
GOLD_ABOVE = 10000.0

LEVEL_RANK = {"BRONZE": 1, "SILVER": 2, "GOLD": 3}


def line_total(amount: Column, unit_price: Column) -> Column:
    """Quantity times unit price in 32-bit float; null if either is null."""
    return (amount.cast("float") * unit_price.cast("float")).cast("float")


def loyalty_level(total: Column) -> Column:
    """GOLD above 10000, SILVER above 5000, else BRONZE (5000 is BRONZE, 10000 SILVER)."""
    return (
        F.when(total > F.lit(GOLD_ABOVE).cast("float"), F.lit("GOLD"))
        .when(total > F.lit(SILVER_ABOVE).cast("float"), F.lit("SILVER"))
        .otherwise(F.lit("BRONZE"))
    )


def standing(total: Column) -> Column:
    """The tier a spend implies, NONE at 1000 or below."""
    return F.when(total > F.lit(LOYALTY_FLOOR).cast("float"), loyalty_level(total)).otherwise(F.lit("NONE"))


def level_rank(level: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, rank in LEVEL_RANK.items():
        expr = F.when(level == name, F.lit(rank)).otherwise(expr)
    return expr
