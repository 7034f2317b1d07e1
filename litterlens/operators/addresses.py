"""One spelling for every place."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litterlens.functions.text import strip_space


@F.pandas_udf(T.StringType())
def place_key(address: pd.Series) -> pd.Series:
    """What the spellings of one place have in common: composed characters in lower case,
    with single spaces. Accents, punctuation and word order still tell places apart."""
    def key(text):
        lowered = unicodedata.normalize("NFC", text).lower()
        return " ".join(unicodedata.normalize("NFC", lowered).split())
    return address.map(key, na_action="ignore")


def common_spellings(reports: DataFrame) -> DataFrame:
    """Each ``location_address`` that occurs, blank ones left out, with the ``address`` its
    place is written most often; of equally frequent spellings the one with the lowest id.

    Reports are counted by spelling first, so only distinct spellings are normalised."""
    known = reports.where(strip_space("location_address") != "")
    spellings = known.groupBy("location_address").agg(
        F.struct(F.count(F.lit(1)).alias("reports"), (-F.min("id")).alias("earliest")).alias("use"))
    keyed = spellings.withColumn("place", place_key("location_address"))
    best = keyed.groupBy("place").agg(F.max_by("location_address", "use").alias("address"))
    return keyed.join(best, "place").select("location_address", "address")


def unify_addresses(reports: DataFrame) -> DataFrame:
    """``reports`` with every address in its place's common spelling; the address as
    reported is kept in ``reported_address``. Reports without an address stay as they are.

    Only spellings that change are joined, so a place where most reports agree adds no
    hot key on that side; the engine splits a hot one on the reports' side."""
    changed = (common_spellings(reports).where("location_address != address")
               .withColumnRenamed("location_address", "reported_address"))
    return (reports.withColumnRenamed("location_address", "reported_address")
            .join(changed, "reported_address", "left")
            .withColumn("location_address", F.coalesce("address", "reported_address")).drop("address"))
