"""Texts as the operators see them.

Python helpers work on UTF-8 bytes. There ``split`` and ``strip`` know exactly the ASCII white space,
``lower`` changes exactly A to Z, and invalid input cannot fail to decode.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from footfall.llm.frames import quoted_col

WORD = r"[^\x20\x09-\x0D]+"

CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def text_or_empty(name: str) -> Column:
    """The text column ``name``, with NULL read as the empty text."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def utf8_bytes(name: str) -> Column:
    """The bytes of ``text_or_empty``."""
    return text_or_empty(name).cast("binary")


def word_count(name: str) -> Column:
    """How many runs of characters other than ASCII white space the text column ``name`` has."""
    return F.regexp_count(text_or_empty(name), F.lit(WORD)).cast("long")


def count_code_points(text: bytes) -> int:
    """The length of a text in code points."""
    return len(text.translate(None, CONTINUATION_BYTES))


def apply_text_udf(
    measure: Callable[[bytes], object], returns: str, text: Column
) -> Column:
    """``measure`` of every value of a binary column, computed in Arrow batches. ``returns`` is its SQL type."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def measure_all(texts: pa.Array) -> pa.Array:
        return pa.array([measure(value.as_py()) for value in texts], arrow_kind)

    return F.arrow_udf(measure_all, kind)(text)
