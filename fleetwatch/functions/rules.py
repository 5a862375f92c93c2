"""Alert rule expressions.

Spark orders NaN above every other double and treats NaN = NaN as true, which
is exactly the comparison the alert rule is defined with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_Z


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_ratio_flag(mean, std, z: float = DEFAULT_Z) -> Column:
    """``abs(mean) > z * std`` with a non-NULL std; never NULL.

    This is the rule the alert layer grades windows with.  It compares a
    window's mean with its spread, so a steady signal far from zero fires and a
    noisy one does not; it is not a z-score of any reading.
    """
    m, s = _col(mean), _col(std)
    return F.coalesce(s.isNotNull() & (F.abs(m) > F.lit(float(z)) * s), F.lit(False))


def severity_of(*flags) -> Column:
    """``critical`` when every flag holds, ``warning`` when one does, else ``normal``."""
    cols = [_col(f) for f in flags]
    every, some = cols[0], cols[0]
    for c in cols[1:]:
        every = every & c
        some = some | c
    return F.when(every, "critical").when(some, "warning").otherwise("normal")


def severity_rank(c) -> Column:
    """3 for critical, 2 for warning, 1 for normal, 0 for anything else."""
    s = _col(c)
    return (F.when(s == "critical", 3).when(s == "warning", 2)
            .when(s == "normal", 1).otherwise(0))
