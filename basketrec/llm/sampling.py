"""Stratified sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.functions.hashing import uniform

MAX_LABELS = 256


def label_counts(df: DataFrame, label_col: str) -> dict:
    """Return row counts sorted by label. Raise ``ValueError`` if there are more than ``MAX_LABELS`` labels."""
    counts = dict(sorted(df.groupBy(label_col).count().limit(MAX_LABELS + 1).collect()))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn {MAX_LABELS} labels at most")
    return counts


def sample_per_label(
    df: DataFrame, label_col: str, key_col: str, counts: dict, target_counts: dict
) -> DataFrame:
    """Sample about ``target_counts`` rows per label by hashing ``key_col``. Labels within target keep all rows."""
    fraction = F.lit(0.0)
    if counts:
        fractions = [target_counts[label] / count for label, count in counts.items()]
        fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[
            F.col(label_col)
        ]
    return df.filter(uniform(0, "training sample", key_col) < fraction)
