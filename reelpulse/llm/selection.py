"""Carry decisions about rows back to the whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``df`` whose id and text are in ``kept`` (``id``, ``text_key``), each once.

    The text's hash tells apart rows that share an id. Rows repeated in full
    count as one. Columns of ``df`` are returned unchanged, whatever their names.
    """
    text = F.coalesce(df[text_col], F.lit(""))
    matched = df.join(kept, df[id_col].eqNullSafe(kept["id"]) & (F.xxhash64(text) == kept["text_key"]), "left_semi")
    return matched.dropDuplicates([id_col, text_col])
