"""Observe a DataFrame as it passes, without changing it.

``tap`` attaches named metrics (row counts per label) with
``DataFrame.observe``; Spark computes them inside the job that consumes the
DataFrame, so observing costs no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str, labels: dict[str, Column] | None = None) -> tuple[DataFrame, Observation]:
    """Return ``df`` unchanged with an observation counting all rows and the
    rows matching each labelled condition. Read ``observation.get`` after an
    action has consumed the returned DataFrame."""
    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(cond).alias(label) for label, cond in (labels or {}).items()]
    return df.observe(observation, *metrics), observation
