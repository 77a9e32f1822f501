"""Row identity and small helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.sources.tables import checkpointed

__all__ = ["checkpointed", "row_keys", "replace_text", "tokenizer_file"]


def row_keys(text: str = "text", doc_id: str = "doc_id") -> tuple[Column, Column]:
    """Two hashes, of id and of text, that name a document in joins.

    Neither is ever null, so documents without an id or a text join like any
    other.  Rows that agree in both are repeats of one document and share
    every decision.
    """
    return F.xxhash64(F.col(doc_id)), F.xxhash64(F.col(text))


def replace_text(docs: DataFrame, new_text: Column) -> list[Column]:
    """The columns of ``docs`` with ``text`` replaced and ``n_chars``, if there, made to fit.

    ``docs`` is expected to be packed in a struct column ``row``.
    """
    fields = docs.schema["row"].dataType.fields
    out = []
    for f in fields:
        if f.name == "text":
            out.append(new_text.alias("text"))
        elif f.name == "n_chars":
            out.append(F.length(new_text).cast(f.dataType).alias("n_chars"))
        else:
            out.append(F.col("row").getField(f.name).alias(f.name))
    return out


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR`` of this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
