"""Name normalization for matching spelling variants of the same name."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(column: str) -> Column:
    """Normalize a name column to Unicode NFKD, keep only letters and decimal digits, and uppercase it.

    Spark has no Unicode normalization, so non-ASCII names go through a pandas UDF. Apply this to distinct
    names rather than to every award.
    """

    def normalize(text: str) -> str:
        return "".join(
            c
            for c in unicodedata.normalize("NFKD", text)
            if c.isalpha() or c.isdecimal()
        ).upper()

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    is_ascii = F.octet_length(column) == F.length(column)
    normalized_ascii = F.upper(F.regexp_replace(column, "[^A-Za-z0-9]+", ""))
    return F.when(is_ascii, normalized_ascii).otherwise(
        normalize_udf(F.when(~is_ascii, F.col(column)))
    )
