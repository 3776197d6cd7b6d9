"""Tail probabilities for the experiment tests.

Spark has no error function, so the normal and one-degree chi-square tails are
evaluated with a vectorized pandas UDF. They only ever run on aggregated rows (one per
experience and market), never on events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _erfc_udf():
    # Built on demand and self-contained, so Python workers need nothing but pandas.
    def erfc(x):
        import math as m

        import pandas as pd
        return pd.Series([m.erfc(v) if v == v and v is not None else None for v in x], dtype="float64")

    return F.pandas_udf(erfc, DoubleType())


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| > |z|) for a standard normal Z."""
    return F.when(z.isNotNull(), _erfc_udf()(F.abs(z) / F.lit(math.sqrt(2.0))))


def chi2_one_dof_p(chi2: Column) -> Column:
    """P(X > chi2) for a chi-square variable with one degree of freedom."""
    return F.when(chi2.isNotNull(), _erfc_udf()(F.sqrt(chi2 / F.lit(2.0))))
