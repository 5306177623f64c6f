"""One name per city, however its rows spell it."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from commerce_lake.functions import state_region


@F.pandas_udf(StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    """Lower-case letters and digits without accents; anything else is one space."""

    def plain(name: str) -> str:
        letters = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
        return " ".join(re.findall(r"[^\W_]+", "".join(letters)))

    return names.map(plain)


def _tidy(text: str) -> F.Column:
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def city_name_map(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each (city, state) spelling of the raw tables with the city's commonest spelling.

    Spellings belong to one city when they differ only in case, accents,
    punctuation or spacing and their state is the same. Ties go to the first
    spelling in code point order; rows without a city or state are left out.
    """
    tables = {"customer": customers, "seller": sellers, "geolocation": geolocation}
    rows = [t.select(F.col(f"{p}_city").alias("raw_city"), F.col(f"{p}_state").alias("raw_state")) for p, t in tables.items()]
    # Python only sees each spelling once.
    raw = (
        rows[0].unionAll(rows[1]).unionAll(rows[2])
        .where("raw_city IS NOT NULL AND raw_state IS NOT NULL")
        .groupBy("raw_city", "raw_state")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumns({"state": F.upper(F.trim("raw_state")), "_spelling": F.lower(_tidy("raw_city")), "_name": _plain_name("raw_city")})
    )
    names = (
        raw.groupBy("state", "_name", "_spelling")
        .agg(F.sum("row_count").alias("_rows"))
        .groupBy("state", "_name")
        .agg(F.min(F.struct(-F.col("_rows"), F.col("_spelling").alias("city"))).alias("_first"))
        .select("state", "_name", "_first.city")
    )
    return raw.join(names, ["state", "_name"]).select(
        "raw_city", "raw_state", "city", "state", state_region("state").alias("region"), "row_count"
    )
