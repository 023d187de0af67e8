"""Let bindings for intermediate values within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it repeatedly.

    Spark's subexpression elimination does not apply inside conditional branches or lambdas.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
