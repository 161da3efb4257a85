"""Country dimension, indicator catalog, yearly observations and indicator relationships, built
from fetched ``[metadata, records]`` pages (columns key, page, status, body)."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregate import pivot_mean, pivot_unique
from quarry.sources.files import write_csv
from quarry.sources.paged_json import page_records

# Indicator codes fetched for the dashboard, by indicator group.
INDICATOR_GROUPS: dict[str, list[str]] = {
    "economic_activity_growth": ["NY.GDP.MKTP.KD.ZG", "NY.GDP.PCAP.CD"],
    "labour_market_indicators": ["SL.UEM.TOTL.ZS", "SL.UEM.1524.ZS", "SL.TLF.TOTL.IN"],
    "trade_globalization": ["NE.EXP.GNFS.CD", "NE.IMP.GNFS.CD"],
    "poverty_inequality": ["SI.POV.NAHC", "SI.POV.GINI"],
    "environmental_indicators": ["EG.FEC.RNEW.ZS", "AG.LND.FRST.ZS"],
    "health_indicators": [
        "SP.DYN.LE00.IN", "SP.DYN.IMRT.IN", "SH.H2O.BASW.ZS", "SH.XPD.CHEX.GD.ZS", "SH.IMM.IDPT", "SH.IMM.MEAS",
        "SH.MMR.RISK.ZS", "SH.DTH.COMM.ZS", "SH.TBS.INCD", "SH.STA.BRTC.ZS", "SH.STA.MMRT", "SP.POP.65UP.TO.ZS",
        "SH.HIV.INCD.ZS",
    ],
    "technology_indicators": ["IT.NET.USER.ZS", "IT.CEL.SETS.P2"],
}
FIRST_YEAR_EXCLUSIVE = 2015

COUNTRY_RECORD = ("id string, iso2Code string, name string, region struct<value: string>, "
                  "adminregion struct<value: string>, incomeLevel struct<value: string>, "
                  "lendingType struct<value: string>, capitalCity string")
CATALOG_RECORD = "id string, name string"
OBSERVATION_RECORD = "country struct<id: string, value: string>, indicator struct<id: string, value: string>, " \
                     "date string, value double"


def country_dimension(pages: DataFrame) -> DataFrame:
    """Countries with region, income level and lending type lifted out of their nested objects;
    the admin region and capital are dropped and the ISO-2 code is the country id."""
    rec = page_records(pages, COUNTRY_RECORD)
    return rec.select(
        "id", F.col("iso2Code").alias("country_id"), "name",
        F.col("region.value").alias("region"), F.col("incomeLevel.value").alias("incomeLevel"),
        F.col("lendingType.value").alias("lendingType"),
    )


def indicator_catalog(pages: DataFrame, csv_path: str | None = None) -> DataFrame:
    """Id and name of every indicator on every catalog page; optionally exported as CSV."""
    catalog = page_records(pages, CATALOG_RECORD).select("id", "name")
    if csv_path:
        write_csv(catalog, csv_path)
    return catalog


def group_table(spark, groups: Mapping[str, Sequence[str]] = INDICATOR_GROUPS) -> DataFrame:
    return spark.createDataFrame([(code, g) for g, codes in groups.items() for code in codes],
                                 "indicator_id string, category string")


def indicator_observations(pages: DataFrame, countries: DataFrame,
                           groups: Mapping[str, Sequence[str]] = INDICATOR_GROUPS) -> DataFrame:
    """Yearly values after 2015 for known countries, tagged with the indicator's group.

    The year becomes an integer; NULL values are kept. Observations join the country table on
    the country id (inner), and the group mapping is a broadcast of the fixed code list.
    """
    rec = page_records(pages, OBSERVATION_RECORD)
    obs = rec.select(
        F.col("country.id").alias("country_id"), F.col("country.value").alias("country_value"),
        F.col("indicator.id").alias("indicator_id"), F.col("indicator.value").alias("indicator_name"),
        F.col("date").try_cast("int").alias("year"), "value",
    ).where(F.col("year") > FIRST_YEAR_EXCLUSIVE)
    tagged = obs.join(F.broadcast(group_table(pages.sparkSession, groups)), "indicator_id", "inner")
    joined = tagged.join(countries, "country_id", "inner")
    return joined.drop("indicator_id", "name", "id")


def indicator_panel(observations: DataFrame) -> DataFrame:
    """One row per country and year with a column for each observed indicator.

    Columns are the indicator names in lower case, other characters than letters and digits as ``_``.
    A country with two values for one indicator and year fails the job, as either could be wrong.
    """
    names = [r[0] for r in observations.select("indicator_name").distinct().orderBy("indicator_name").collect()]
    wide = pivot_unique(observations, ["country_id", "country_value", "year"], "indicator_name", "value", names)
    return wide.toDF("country_id", "country", "year", *[re.sub(r"\W+", "_", name.lower()) for name in names])


def indicator_relationships(observations: DataFrame, category: str = "health_indicators",
                            groups: Mapping[str, Sequence[str]] = INDICATOR_GROUPS) -> DataFrame:
    """Pivot one group's indicators by (country, year), averaging repeats, then correlate every
    pair of indicators over the rows where both are present and fit the second on the first.

    Output: indicator_a, indicator_b, n, r, slope, intercept.
    """
    obs = observations.where(F.col("category") == category)
    names = [r[0] for r in obs.select("indicator_name").distinct().orderBy("indicator_name").collect()]
    wide = pivot_mean(obs, ["country_value", "year"], "indicator_name", "value", names)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    if not pairs:
        return observations.sparkSession.createDataFrame(
            [], "indicator_a string, indicator_b string, n bigint, r double, slope double, intercept double")
    # One aggregate over the wide table gives every pair's co-moments; r, slope and intercept follow.
    aggs = []
    for i, (a, b) in enumerate(pairs):
        xa, yb = F.col(f"`{a}`"), F.col(f"`{b}`")
        aggs.append(F.struct(
            F.lit(a).alias("indicator_a"), F.lit(b).alias("indicator_b"),
            F.regr_count(yb, xa).cast("bigint").alias("n"), F.regr_sxx(yb, xa).alias("sxx"),
            F.regr_syy(yb, xa).alias("syy"), F.regr_sxy(yb, xa).alias("sxy"),
            F.regr_avgx(yb, xa).alias("mx"), F.regr_avgy(yb, xa).alias("my"),
        ).alias(f"p{i}"))
    moments = wide.agg(*aggs).select(F.inline(F.array(*[F.col(f"p{i}") for i in range(len(pairs))])))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    r = F.when(ok & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return moments.select("indicator_a", "indicator_b", "n", r.alias("r"), slope.alias("slope"),
                          (F.col("my") - slope * F.col("mx")).alias("intercept"))
