"""Normalize free-text place names for comparison."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def fold_name(name: Column | str) -> Column:
    """Strip accents, convert to lowercase, and collapse and trim whitespace. Nulls are preserved.

    Spark has no Unicode normalization, so this uses a pandas UDF: apply it to distinct names rather than
    every row. The UDF is defined locally so that executors do not need to import this package.
    """

    def normalize(text: str) -> str:
        base_chars = (
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char) != "Mn"
        )
        return re.sub(r"[ \t\r\n]+", " ", "".join(base_chars).lower()).strip(" ")

    @pandas_udf(StringType())
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    # Mark the UDF nondeterministic, or predicate pushdown on its result would evaluate it for every row.
    return normalize_names.asNondeterministic()(name)
