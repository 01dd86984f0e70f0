"""Strict JSON validity of stored text.

Spark's JSON readers are lenient (they allow single quotes and trailing text),
and ``try_parse_json`` rejects repeated object keys, which RFC 8259 permits.
Stored JSON is therefore checked by a small Arrow-batched pandas UDF running
the standard-library parser with NaN and Infinity refused. It only classifies
one text value at a time; all grouping and joining stays in Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _make_classifier():
    # Built inside a function so that Spark ships it to executors by value:
    # the executors then need only the standard library and pandas.
    def kind(text):
        """'array', 'object', 'scalar' or 'invalid'; None for a NULL value."""
        if text is None:
            return None

        def refuse(name):
            raise ValueError(f"not JSON: {name}")

        try:
            value = json.JSONDecoder(parse_constant=refuse).decode(text.strip())
        except (ValueError, RecursionError):
            return "invalid"
        if isinstance(value, list):
            return "array"
        if isinstance(value, dict):
            return "object"
        return "scalar"

    return kind


json_kind_of = _make_classifier()


def _make_udf():
    kind = _make_classifier()

    @pandas_udf("string")
    def json_kind(texts: pd.Series) -> pd.Series:
        return texts.map(kind, na_action="ignore")

    return json_kind


def json_kind_col(col: Column) -> Column:
    """Column of 'array', 'object', 'scalar' or 'invalid' (NULL stays NULL)."""
    return _make_udf()(col)
