"""The fixed price list and the order amounts derived from it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit price of each coffee, matched on the exact product text (case and
# spaces significant).  Anything else, NULL included, costs 0.00.
PRICE_LIST = {
    "pour": Decimal("2.50"),
    "latte": Decimal("4.50"),
    "mocha": Decimal("5.00"),
}
NO_PRICE = Decimal("0.00")


def unit_price(product: Column) -> Column:
    """Exact decimal unit price of a product; 0.00 when it is not listed."""
    expr = None
    for name, price in PRICE_LIST.items():
        cond = product == F.lit(name)
        expr = F.when(cond, F.lit(price)) if expr is None else expr.when(cond, F.lit(price))
    return expr.otherwise(F.lit(NO_PRICE))


def line_total(product: Column, quantity: Column) -> Column:
    """Price times quantity for a listed product, 0.00 for any other.

    This is not ``unit_price * quantity``: a NULL quantity gives NULL for a
    listed product but 0.00 for an unlisted one.
    """
    expr = None
    for name, price in PRICE_LIST.items():
        cond = product == F.lit(name)
        value = F.lit(price) * quantity
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(NO_PRICE))
