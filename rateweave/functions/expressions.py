"""Reusable column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as a rating field may hold it: optional sign, digits with
# at most one point and at least one digit, optional exponent, with white
# space around it allowed.  Group 1 is the number without the white space.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def split_fields(value: Column) -> Column:
    """Split a raw line at every comma, keeping empty and trailing fields."""
    return F.split(value, ",", -1)


def decimal_or_null(field: Column) -> Column:
    """The field as a double when it is a decimal number, else NULL."""
    number = F.regexp_extract(field, DECIMAL_PATTERN, 1)
    return F.when(number != "", number.try_cast("double"))


def is_blank(value: Column) -> Column:
    """True for an empty value or one made only of white space."""
    return F.regexp_like(value, F.lit(r"^\s*$"))


def latest_value(value: str, *order: str) -> Column:
    """``value`` of the row that is largest by ``order`` (then by value).

    ``max`` over a struct compares field by field, so it picks the last row
    in the given order and breaks a full tie on the larger value.  It is an
    ordinary aggregate, so Spark aggregates partially before the shuffle.
    """
    fields = [F.col(c) for c in order] + [F.col(value).alias("__value")]
    return F.max(F.struct(*fields))["__value"]


def first_value(value: str, *order: str) -> Column:
    """``value`` of the row that is smallest by ``order`` (then by value)."""
    fields = [F.col(c) for c in order] + [F.col(value).alias("__value")]
    return F.min(F.struct(*fields))["__value"]


def long_division(part: Column, whole: Column, steps: int = 4) -> Column:
    """``part / whole`` of whole decimals, 0 <= part <= whole, correctly rounded.

    Every step adds nine digits.  36 digits decide the rounding of any fraction
    whose lowest terms are below 2^53, and equal fractions always give the same
    digits.  NULL where a product has more than 38 digits.
    """
    billion = F.lit(10**9).cast("decimal(10,0)")
    digits, rest = F.lit(0).cast("decimal(1,0)"), part
    for _ in range(steps):
        grown = F.try_multiply(rest, billion)
        digits = (digits * billion + F.call_function("div", grown, whole)).cast("decimal(38,0)")
        rest = grown % whole
    # Reading the number as text rounds once, where a division would round again.
    return F.concat(digits.cast("string"), F.lit(f"E-{9 * steps}")).cast("double")


def pearson_weight(
    n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column, syy: Column
) -> Column:
    """Pearson correlation of two co-rated vectors from their running sums.

    With c = n*sxy - sx*sy, vx = n*sxx - sx^2 and vy = n*syy - sy^2 the weight
    is sign(c) * sqrt(c^2 / (vx * vy)).  For whole-number ratings all terms are
    exact, so weights equal in exact arithmetic come out bit-equal and a zero
    numerator is detected exactly.  Where the products pass 2^53, from some
    5,000 co-ratings on, they are divided as decimals; those hold up to some
    ten million co-ratings from 1 to 5.

    The result is NULL when there is no correlation (zero numerator, constant
    side, fewer than two co-ratings), and it is clipped to [-1, 1] against
    rounding on fractional ratings.
    """
    nd = n.cast("double")
    c = nd * sxy - sx * sy
    vx = nd * sxx - sx * sx
    vy = nd * syy - sy * sy
    rounded = F.try_divide(c * c, vx * vy)
    weight = F.signum(c) * F.sqrt(F.when(vx * vy < 2.0**53, rounded).otherwise(_ratio_of_large(c, vx, vy, rounded)))
    clipped = F.least(F.greatest(weight, F.lit(-1.0)), F.lit(1.0))
    return F.when((c != 0) & (vx > 0) & (vy > 0), clipped)


def _ratio_of_large(c: Column, vx: Column, vy: Column, rounded: Column) -> Column:
    """c^2 / (vx * vy) where the products are too large to be exact as doubles."""

    def exact(terms: Column) -> Column:
        c, vx, vy = (terms[i].cast("decimal(19,0)") for i in range(3))
        return F.coalesce(long_division(c * c, vx * vy), terms[3])

    return F.element_at(F.transform(F.array(F.array(c, vx, vy, rounded)), exact), 1)


@dataclass(frozen=True)
class Axis:
    """Which side of the rating matrix a neighborhood method compares.

    ``entity`` is the column whose members get similarity weights and
    neighbors; ``via`` is the column they are co-rated on.
    """

    name: str
    entity: str
    via: str

    @property
    def a(self) -> str:
        return self.entity.replace("_id", "_a")

    @property
    def b(self) -> str:
        return self.entity.replace("_id", "_b")


USER_AXIS = Axis("user", "user_id", "business_id")
ITEM_AXIS = Axis("item", "business_id", "user_id")
