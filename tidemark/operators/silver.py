"""Silver transforms: category translation, lookup gaps, UTC times, zip centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefn import BUSINESS_ZONE, local_to_utc


def translate_categories(products: DataFrame, translation: DataFrame,
                         category: str = "product_category_name",
                         english: str = "product_category_name_english") -> DataFrame:
    """Add ``category_english`` and a ``translation`` label to every product.

    A category equal to a translation key takes the English name as stored
    ('translated'); any other non-NULL category keeps its own name
    ('untranslated'); a NULL category stays NULL ('uncategorized').  The
    lookup is de-duplicated on its key so no product is multiplied.
    """
    lookup = (translation.groupBy(category).agg(F.min(english).alias("_english"))
                         .withColumnRenamed(category, "_category"))
    joined = products.join(lookup, products[category] == lookup["_category"], "left")
    label = (F.when(F.col(category).isNull(), F.lit("uncategorized"))
              .when(F.col("_category").isNotNull(), F.lit("translated"))
              .otherwise(F.lit("untranslated")))
    return (joined.withColumn("category_english",
                              F.when(F.col("_category").isNotNull(), F.col("_english"))
                               .otherwise(F.col(category)))
                  .withColumn("translation", label)
                  .drop("_category", "_english"))


def lookup_gaps(df: DataFrame, lookup: DataFrame, on: str, lookup_on: str | None = None,
                count_name: str = "rows") -> DataFrame:
    """Non-NULL values of ``on`` missing from the lookup, with the rows carrying them."""
    lookup_on = lookup_on or on
    counts = df.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias(count_name))
    keys = lookup.select(F.col(lookup_on).alias(on))
    return counts.join(keys, on, "left_anti")


def normalize_utc(df: DataFrame, columns, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Convert local wall-clock columns to UTC wall-clock; other columns untouched."""
    columns = set(columns)
    return df.select(*[local_to_utc(F.col(c), zone).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def zip_centroids(geo: DataFrame, zip_col: str = "geolocation_zip_code_prefix",
                  lat: str = "geolocation_lat", lng: str = "geolocation_lng",
                  state: str = "geolocation_state") -> DataFrame:
    """One point per zip prefix: rows, distinct points, mean of the distinct points, modal state.

    Both passes aggregate before they shuffle: (zip, lat, lng) groups first
    collapse repeated points (a zip holding a large share of rows is spread
    over many point groups), then the per-zip aggregate combines partial
    sums.  The modal state is a max over (count, reversed order) per zip.
    """
    points = geo.groupBy(zip_col, lat, lng).agg(F.count(F.lit(1)).alias("_n"))
    centre = points.groupBy(zip_col).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("points"),
        F.avg(lat).alias("lat"),
        F.avg(lng).alias("lng"))
    states = geo.groupBy(zip_col, state).agg(F.count(F.lit(1)).alias("_n"))
    # Most frequent state, ties to the smallest value: minimum of (-count, state).
    modal = states.groupBy(zip_col).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(state).alias("s"))).alias("_m"))
    return (centre.join(modal.select(zip_col, F.col("_m.s").alias("state")), zip_col, "left")
                  .select(F.col(zip_col), "rows", "points", "lat", "lng", "state"))
