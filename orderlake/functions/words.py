"""Words of natural-language text in composed, lower-case form."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A letter or digit, then letters, combining marks and digits.
WORD = r"([\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*)"


@F.arrow_udf(T.StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text with accents joined to their letters (Unicode form NFC), for which Spark has no function."""
    return pa.array([t and unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def words_of(text: str | Column) -> Column:
    """The words of a text in order: neither letter case nor how accents are encoded matters."""
    return F.transform(F.regexp_extract_all(composed(text), F.lit(WORD), F.lit(1)), F.lower)
