"""Ratcliff/Obershelp similarity as a vectorised (Arrow-batched) pandas UDF.

The ratio is 2M/T: T is the total length of both strings and M the number of
characters in matching blocks, found by taking the longest common block
(earliest in the first string, then in the second, on ties) and recursing on
both sides.  No character is treated as junk.  The first argument is the
candidate, the second the probe: the measure is not symmetric.

This is the only string score computed in Python; callers choose the pairs
with ``ngram_index``, which misses none that reaches the cutoff.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def ratio(candidate: str, probe: str) -> float:
    """Ratcliff/Obershelp ratio of two strings (1.0 for two empty strings)."""
    return SequenceMatcher(None, candidate, probe, autojunk=False).ratio()


@pandas_udf(DoubleType())
def similarity(candidate: pd.Series, probe: pd.Series, cutoff: pd.Series) -> pd.Series:
    """Column-wise :func:`ratio`; NULL when an input is NULL or the cutoff is out of reach.

    Upper bounds of the ratio are checked first, so most pairs never run the
    block search.  What is known of a probe is kept for the rows that follow.
    """
    matcher, last, found = SequenceMatcher(None, autojunk=False), None, []
    for a, b, least in zip(candidate, probe, cutoff):
        score = None
        if a is not None and b is not None:
            if b != last:
                matcher.set_seq2(b)
                last = b
            matcher.set_seq1(a)
            if matcher.real_quick_ratio() >= least and matcher.quick_ratio() >= least:
                score = matcher.ratio()
        found.append(score if score is not None and score >= least else None)
    return pd.Series(found, dtype="float64")
