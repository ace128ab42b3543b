"""Score-vector expressions: softmax, argmax, probability clipping.

All are higher-order array functions, evaluated in the JVM per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [EPS, 1 - EPS] before taking logs, as log loss does.
LOG_LOSS_EPS = 1e-15


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once a row, not once an element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def softmax(logits: Column) -> Column:
    """Numerically stable softmax of a double array (max subtracted first)."""
    def shares(exps: Column) -> Column:
        total = F.aggregate(exps, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
        return _bound(total, lambda t: F.transform(exps, lambda x: x / t))

    exps = _bound(F.array_max(logits), lambda top: F.transform(logits, lambda x: F.exp(x - top)))
    return _bound(exps, shares)


def argmax(values: Column) -> Column:
    """0-based index of the largest element; the lowest index wins a tie."""
    return (F.array_position(values, F.array_max(values)) - F.lit(1)).cast("int")


def has_no_nulls(values: Column) -> Column:
    return F.forall(values, lambda x: x.isNotNull())


def clipped_log_loss(prob: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """-ln(p) with p clipped away from 0 and 1."""
    return -F.log(F.greatest(F.least(prob, F.lit(1.0 - eps)), F.lit(eps)))
