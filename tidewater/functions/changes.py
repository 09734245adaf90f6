"""Predicates on change rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.schemas import CHANGE_OPS


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_valid_change(key="sale_id", op="cdc_op") -> Column:
    """A change can be applied when its key is present and its op is exactly
    one of c, u or d: case-sensitive, untrimmed."""
    return F.coalesce(_col(key).isNotNull() & _col(op).isin(*CHANGE_OPS), F.lit(False))


def is_upsert(op="cdc_op") -> Column:
    """Creates and updates, the ops that leave a row behind."""
    return F.coalesce(_col(op).isin("c", "u"), F.lit(False))


def op_priority(op="cdc_op") -> Column:
    """Tie-break between changes of equal sequence: d beats u, which beats c."""
    o = _col(op)
    return F.when(o == "d", 3).when(o == "u", 2).when(o == "c", 1).otherwise(0)
