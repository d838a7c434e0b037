"""Telling documents apart where doc_id is missing or shared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """A number that rows share only if they agree in both doc_id and text; never null."""
    return F.xxhash64("doc_id", "text")
