"""Bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents used for training, at most about this many.
TRAINING_DOCS = 50_000
_DRAWS = 1_000_000


def labelled_texts(docs: DataFrame, labels: DataFrame, text_col: str, id_col: str, label_col: str, limit: int = TRAINING_DOCS) -> DataFrame:
    """``text_col`` and ``label_col`` of about ``limit`` labelled documents, or of all if there are fewer.

    A hash of the id draws them from ``labels``.  Only these ids and labels are
    broadcast to the documents, so no text is shuffled at any size.  Rows
    without an id, a label or a text are left out.
    """
    known = labels.select(id_col, label_col).dropna()
    share = min(1.0, limit / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(id_col), F.lit(_DRAWS)) < share * _DRAWS)
    return docs.select(id_col, text_col).dropna().join(F.broadcast(drawn), id_col).select(text_col, label_col)
