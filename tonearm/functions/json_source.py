"""Split a JSON array into the raw source text of its elements.

Spark's JSON functions re-serialise each element, which rounds high-precision numbers and converts
very large ones to strings. Here the parser is only used to find each element's end offset.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARRAY_START_PATTERN = re.compile(r"[ \t\n\r]*\[[ \t\n\r]*")
_COMMA_PATTERN = re.compile(r"[ \t\n\r]*,[ \t\n\r]*")
_ARRAY_END_PATTERN = re.compile(r"[ \t\n\r]*\][ \t\n\r]*\Z")


def source_elements(content: Column | str) -> Column:
    """Return each element verbatim, or null unless the bytes are one valid UTF-8 JSON array."""
    return F.arrow_udf(_split_array_batch, "array<string>")(content)


def _split_array_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        map(_split_array, contents.cast(pa.binary()).to_pylist()), pa.list_(pa.string())
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _split_array(content: bytes | None) -> list[str] | None:
    decoder = json.JSONDecoder(
        parse_float=str, parse_int=str, parse_constant=_reject_constant
    )
    try:
        text, elements = (content or b"").decode(), []
        if not (separator := _ARRAY_START_PATTERN.match(text)):
            return None
        if _ARRAY_END_PATTERN.match(text, separator.end()):
            return []
        while separator:
            _, end = decoder.raw_decode(text, separator.end())
            elements.append(text[separator.end() : end])
            separator = _COMMA_PATTERN.match(text, end)
    except (ValueError, RecursionError):
        return None
    return elements if _ARRAY_END_PATTERN.match(text, end) else None
