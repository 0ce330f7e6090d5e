"""Documents with their columns set aside, so that no name can clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, text: str, **roles: str | Column) -> DataFrame:
    """``docs`` as ``doc`` (all columns but the text), ``text`` and ``roles``, each a column by a new name."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(
        F.struct(F.lit(True).alias("__packed"), *rest).alias("doc"), F.col(f"`{text}`").alias("text"),
        *[(F.col(f"`{c}`") if isinstance(c, str) else c).alias(name) for name, c in roles.items()])


def columns_of(docs: DataFrame, text: str | None, leave_out: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``docs``, in order, out of what :func:`packed` made."""
    return [(F.col("text") if c == text else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c not in leave_out]
