"""Exact revenue arithmetic.

Revenue is quantity × price summed in DECIMAL(38, 10), so totals do not drift
with the order of a double sum and retractions cancel exactly. NaN and
infinite products cannot live in a decimal; they are counted instead, which
keeps them retractable too. `finalize_revenue` turns the components back into
the DOUBLE the tables expose."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_DECIMAL = "decimal(27,10)"
QUANTITY_DECIMAL = "decimal(10,0)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def rounded_price(price, scale: int | None) -> Column:
    """Optionally round a price half away from zero to ``scale`` decimals
    (``scale=2`` rounds to whole cents) before it enters revenue."""
    p = _col(price)
    if scale is None:
        return p
    factor = 10.0**scale
    return F.round(p * F.lit(factor), 0) / F.lit(factor)


def revenue_terms(quantity="quantity", price="price") -> dict[str, Column]:
    """Per-row revenue terms; summing each over a group, optionally times a
    sign of +1 or -1, gives the group's revenue components."""
    q = _col(quantity)
    p = _col(price)
    contributing = q.isNotNull() & p.isNotNull()
    product = q.cast("double") * p
    p_exact = F.when(~F.isnan(p) & (F.abs(p) != F.lit(float("inf"))), p.try_cast(PRICE_DECIMAL))
    exact_ok = contributing & p_exact.isNotNull()
    return {
        "contrib_rows": F.when(contributing, 1).otherwise(0),
        "revenue_exact": F.when(exact_ok, q.cast(QUANTITY_DECIMAL) * p_exact),
        "revenue_inexact": F.when(
            contributing & ~exact_ok & ~F.isnan(product) & (F.abs(product) != F.lit(float("inf"))),
            product,
        ),
        "inexact_rows": F.when(
            contributing & ~exact_ok & ~F.isnan(product) & (F.abs(product) != F.lit(float("inf"))), 1
        ).otherwise(0),
        "nan_rows": F.when(contributing & F.isnan(product), 1).otherwise(0),
        "pos_inf_rows": F.when(contributing & (product == F.lit(float("inf"))), 1).otherwise(0),
        "neg_inf_rows": F.when(contributing & (product == F.lit(float("-inf"))), 1).otherwise(0),
    }


def _decimal_to_double(d: Column) -> Column:
    # Through text, because Java's double parsing is correctly rounded while
    # a scaled-long conversion can be off by one unit in the last place.
    return d.cast("string").cast("double")


def finalize_revenue(
    contrib_rows="contrib_rows",
    revenue_exact="revenue_exact",
    revenue_inexact="revenue_inexact",
    nan_rows="nan_rows",
    pos_inf_rows="pos_inf_rows",
    neg_inf_rows="neg_inf_rows",
) -> Column:
    """Total revenue as DOUBLE: null when no row contributes, NaN when a
    contributing product is NaN (or infinities of both signs meet)."""
    nan, pinf, ninf = _col(nan_rows), _col(pos_inf_rows), _col(neg_inf_rows)
    exact = F.coalesce(_decimal_to_double(_col(revenue_exact)), F.lit(0.0))
    return (
        F.when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
        .when(pinf > 0, F.lit(float("inf")))
        .when(ninf > 0, F.lit(float("-inf")))
        .when(_col(contrib_rows) <= 0, F.lit(None).cast("double"))
        .otherwise(exact + F.coalesce(_col(revenue_inexact), F.lit(0.0)))
    )


def finalize_average(total_revenue, total_orders, revenue_exact="revenue_exact", inexact_rows="inexact_rows") -> Column:
    """Revenue per order rounded half away from zero to two decimals, in
    decimal arithmetic when the revenue is exact; null when revenue is null
    or there are no orders."""
    rev = _col(total_revenue)
    n = _col(total_orders)
    exact_avg = F.round(_col(revenue_exact) / n.cast("decimal(20,0)"), 2)
    finite = ~F.isnan(rev) & (F.abs(rev) != F.lit(float("inf")))
    return (
        F.when(rev.isNull() | n.isNull() | (n == 0), F.lit(None).cast("double"))
        .when(~finite, rev / n)
        .when(_col(inexact_rows) > 0, F.round(rev / n, 2))
        .otherwise(F.coalesce(_decimal_to_double(exact_avg), F.lit(0.0)))
    )
