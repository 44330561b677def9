"""Constraint jobs over the nine source tables: required values, rules, keys, parents,
types and lengths, category lookups, and the quarantining load of order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import row_key
from tidemark.operators import constraints as cons
from tidemark.operators.profile import union_all
from tidemark.operators.silver import lookup_gaps, translate_categories as translate
from tidemark.session import scratch_dir
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import read_table
from tidemark.specs import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, SOURCE_TABLES, TableSpec

# Declared row rules: a review score from 1 to 5, and card installments from 1
# to 12 while any other payment type takes exactly one.
SCORE_RANGE = (1, 5)
CARD_TYPE = "credit_card"
CARD_INSTALLMENTS = (1, 12)


def review_rules() -> dict:
    return {"review_score_range": F.col("review_score").between(*SCORE_RANGE)}


def payment_rules() -> dict:
    """A rule whose input is NULL passes, including a NULL payment type."""
    rule = (F.when(F.col("payment_type").isNull(), F.lit(None))
             .when(F.col("payment_type") == CARD_TYPE,
                   F.col("payment_installments").between(*CARD_INSTALLMENTS))
             .otherwise(F.col("payment_installments") == 1))
    return {"installments_by_type": rule}


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per NULL in a column the schema declares required."""
    return union_all([cons.check_not_null(read_table(spark, data_dir, name), spec)
                      for name, spec in SOURCE_TABLES.items()])


def rule_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the review score range or the installments-by-type rule; NULL passes."""
    reviews = read_table(spark, data_dir, "order_reviews")
    payments = read_table(spark, data_dir, "order_payments")
    return union_all([
        cons.check_predicate(reviews, review_rules(), "order_reviews", ORDER_REVIEWS.key,
                             {"review_score_range": F.col("review_score")}),
        cons.check_predicate(payments, payment_rules(), "order_payments", ORDER_PAYMENTS.key,
                             {"installments_by_type": F.col("payment_installments")}),
    ])


RULE_CHECK_VIOLATIONS_SQL = """
SELECT 'order_reviews' AS table_name, review_id || '|' || order_id AS row_key,
       'review_score_range' AS rule, CAST(review_score AS VARCHAR) AS value
FROM order_reviews WHERE NOT (review_score BETWEEN 1 AND 5)
UNION ALL
SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), 'installments_by_type',
       CAST(payment_installments AS VARCHAR)
FROM order_payments
WHERE CASE WHEN payment_type = 'credit_card' THEN NOT (payment_installments BETWEEN 1 AND 12)
           ELSE payment_installments <> 1 END
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary key values that repeat or contain a NULL, with their copies."""
    return union_all([cons.check_primary_key(read_table(spark, data_dir, name), spec.key, name)
                      for name, spec in SOURCE_TABLES.items() if spec.key])


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, "
    + " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in spec.key)
    + f" AS row_key, count(*) AS copies FROM {name} GROUP BY "
    + ", ".join(spec.key)
    + " HAVING count(*) > 1 OR " + " OR ".join(f"{c} IS NULL" for c in spec.key)
    for name, spec in SOURCE_TABLES.items() if spec.key)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child reference values naming no parent row, per declared parent reference."""
    frames = {n: read_table(spark, data_dir, n) for n in SOURCE_TABLES}
    parts = []
    for name, spec in SOURCE_TABLES.items():
        for fk in spec.foreign_keys:
            orphans = cons.check_foreign_key(frames[name], frames[fk.parent], fk)
            parts.append(orphans.select(F.lit(f"{name}.{fk.name}").alias("reference"),
                                        row_key(fk.columns).alias("missing_value"), "child_rows"))
    return union_all(parts)


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}.{fk.name}' AS reference, c.{fk.columns[0]} AS missing_value, count(*) AS child_rows "
    f"FROM {name} c WHERE c.{fk.columns[0]} IS NOT NULL AND c.{fk.columns[0]} NOT IN "
    f"(SELECT {fk.parent_columns[0]} FROM {fk.parent} WHERE {fk.parent_columns[0]} IS NOT NULL) "
    f"GROUP BY c.{fk.columns[0]}"
    for name, spec in SOURCE_TABLES.items() for fk in spec.foreign_keys)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories missing from the translation lookup, with products affected."""
    return lookup_gaps(read_table(spark, data_dir, "products"),
                       read_table(spark, data_dir, "category_translation"),
                       "product_category_name", count_name="products")


UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(*) AS products FROM products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY product_category_name
"""


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its English category (or fallback) and a translation label."""
    products = read_table(spark, data_dir, "products")
    translation = read_table(spark, data_dir, "category_translation")
    return translate(products, translation).select("product_id", "product_category_name",
                                                   "category_english", "translation")


TRANSLATE_CATEGORIES_SQL = """
SELECT p.product_id, p.product_category_name,
       CASE WHEN t.product_category_name IS NOT NULL THEN t.product_category_name_english
            ELSE p.product_category_name END AS category_english,
       CASE WHEN p.product_category_name IS NULL THEN 'uncategorized'
            WHEN t.product_category_name IS NOT NULL THEN 'translated'
            ELSE 'untranslated' END AS translation
FROM products p LEFT JOIN category_translation t USING (product_category_name)
"""


def type_violations(text_frames: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Cast text-typed tables to their declared types; report unparsable, overflowing
    and over-long values (one row per offending cell)."""
    return union_all([cons.conform_types(text_frames[name], specs[name])[1]
                      for name in text_frames])


# Item rules, in the order their names are reported.
ITEM_RULES = ("not_null", "orphan_order", "orphan_product", "orphan_seller", "primary_key")


def quarantine_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """Every item row with its verdict and the sorted names of the rules it breaks.

    Key repeats are counted per key (a grouped aggregate) and joined back;
    parents are reduced to their distinct keys before the lookups.
    """
    keys = list(ORDER_ITEMS.key)
    copies = (items.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
                   .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_copies"))
    tagged = (items.join(copies, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], "left")
                   .select(*items.columns, "_copies"))

    def parent_flag(df, parent, column, parent_column, flag):
        keys_df = parent.select(F.col(parent_column).alias(column)).distinct().withColumn(flag, F.lit(1))
        return df.join(keys_df, column, "left")

    tagged = parent_flag(tagged, orders, "order_id", "order_id", "_has_order")
    tagged = parent_flag(tagged, products, "product_id", "product_id", "_has_product")
    tagged = parent_flag(tagged, sellers, "seller_id", "seller_id", "_has_seller")
    required = ["order_id", "order_item_id", "shipping_limit_date", "price", "freight_value",
                "updated_at"]
    broken = {
        "not_null": F.greatest(*[F.col(c).isNull() for c in required]),
        "orphan_order": F.col("order_id").isNotNull() & F.col("_has_order").isNull(),
        "orphan_product": F.col("product_id").isNotNull() & F.col("_has_product").isNull(),
        "orphan_seller": F.col("seller_id").isNotNull() & F.col("_has_seller").isNull(),
        "primary_key": F.col("_copies") > 1,
    }
    reasons = F.array_compact(F.array(*[F.when(broken[r], F.lit(r)) for r in sorted(ITEM_RULES)]))
    return (tagged.withColumn("_reasons", reasons)
                  .withColumn("verdict", F.when(F.size("_reasons") == 0, F.lit("valid"))
                                          .otherwise(F.lit("quarantined")))
                  .withColumn("reasons", F.array_join("_reasons", ","))
                  .select(*items.columns, "verdict", "reasons"))


QUARANTINE_ITEMS_SQL = """
WITH c AS (SELECT order_id, order_item_id, count(*) AS n FROM order_items GROUP BY ALL),
t AS (
  SELECT i.order_id, i.order_item_id,
    list_filter([
      CASE WHEN i.order_id IS NULL OR i.order_item_id IS NULL OR i.shipping_limit_date IS NULL
             OR i.price IS NULL OR i.freight_value IS NULL OR i.updated_at IS NULL THEN 'not_null' END,
      CASE WHEN i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'orphan_order' END,
      CASE WHEN i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM products) THEN 'orphan_product' END,
      CASE WHEN i.seller_id IS NOT NULL AND i.seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'orphan_seller' END,
      CASE WHEN c.n > 1 THEN 'primary_key' END
    ], lambda x: x IS NOT NULL) AS r
  FROM order_items i LEFT JOIN c
    ON i.order_id IS NOT DISTINCT FROM c.order_id AND i.order_item_id IS NOT DISTINCT FROM c.order_item_id)
SELECT order_id, order_item_id, CASE WHEN len(r) = 0 THEN 'valid' ELSE 'quarantined' END AS verdict,
       array_to_string(r, ',') AS reasons
FROM t
"""


def load_items_with_quarantine(spark: SparkSession, data_dir: str, target: str | None = None
                               ) -> DataFrame:
    """Publish valid item rows and, beside them, every rule-breaking row with its reasons.

    Both tables come from one verdict pass (persisted, so the two writes do
    not recompute it) and are published together.  Returns the verdict of
    every input row as read back from the two published tables.
    """
    items = read_table(spark, data_dir, "order_items")
    verdicts = quarantine_items(items, read_table(spark, data_dir, "shop_orders"),
                                read_table(spark, data_dir, "products"),
                                read_table(spark, data_dir, "sellers")).persist()
    catalog = Catalog(spark, target or scratch_dir(spark, "items"))
    try:
        catalog.publish({
            "order_items": verdicts.filter(F.col("verdict") == "valid").select(*items.columns),
            "order_items_quarantine": verdicts.filter(F.col("verdict") == "quarantined")
                                              .select(*items.columns, "reasons"),
        })
    finally:
        verdicts.unpersist()
    valid = catalog.read("order_items").select("order_id", "order_item_id",
                                               F.lit("valid").alias("verdict"), F.lit("").alias("reasons"))
    held = catalog.read("order_items_quarantine").select("order_id", "order_item_id",
                                                         F.lit("quarantined").alias("verdict"), "reasons")
    return valid.unionByName(held)


# Accented letters and the plain letters they compare equal to in place names.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"
# (table, column, kind) of the place-name columns that are typed by hand.
PLACE_COLUMNS = (("customers", "customer_city", "city"), ("customers", "customer_state", "state"),
                 ("sellers", "seller_city", "city"), ("sellers", "seller_state", "state"),
                 ("geolocation", "geolocation_city", "city"),
                 ("geolocation", "geolocation_state", "state"))


def canonical_place(value, kind: str):
    """Canonical spelling: accents removed, white space trimmed and collapsed;
    cities in lower case, states in upper case."""
    plain = F.trim(F.regexp_replace(F.translate(value, ACCENTED, PLAIN), r"\s+", " "))
    return F.lower(plain) if kind == "city" else F.upper(plain)


def spelling_variants(df: DataFrame, table: str, column: str, kind: str) -> DataFrame:
    """Canonical forms of one column reached by more than one spelling, or by a
    spelling that differs from the canonical form, with the rows affected.

    Raw spellings are counted first (one row per distinct spelling, reduced
    map-side), so a city held by a large share of rows costs one group.
    """
    spellings = (df.filter(F.col(column).isNotNull())
                   .groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("canonical", canonical_place(F.col(column), kind)))
    return (spellings.groupBy("canonical")
                     .agg(F.count(F.lit(1)).alias("variants"),
                          F.sum("_n").cast("bigint").alias("rows"),
                          F.sum(F.when(F.col(column) != F.col("canonical"), F.col("_n")).otherwise(0))
                           .cast("bigint").alias("dirty_rows"))
                     .filter((F.col("variants") > 1) | (F.col("dirty_rows") > 0))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             "canonical", "variants", "rows", "dirty_rows",
                             (F.length("canonical") != 2).alias("invalid_state")
                             if kind == "state" else F.lit(None).cast("boolean").alias("invalid_state")))


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty spellings of cities and states (case, accents, white space, odd lengths)."""
    frames = {}
    parts = []
    for table, column, kind in PLACE_COLUMNS:
        frames.setdefault(table, read_table(spark, data_dir, table))
        parts.append(spelling_variants(frames[table], table, column, kind))
    return union_all(parts)


LOCATION_SPELLING_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, canonical, count(*) AS variants,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN {c} <> canonical THEN n ELSE 0 END) AS BIGINT) AS dirty_rows,
       {"length(canonical) <> 2" if k == "state" else "CAST(NULL AS BOOLEAN)"} AS invalid_state
FROM (SELECT {c}, n, {"lower" if k == "city" else "upper"}(trim(regexp_replace(translate({c},
        '{ACCENTED}', '{PLAIN}'), '\\s+', ' ', 'g'))) AS canonical
      FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY 1))
GROUP BY canonical
HAVING count(*) > 1 OR sum(CASE WHEN {c} <> canonical THEN n ELSE 0 END) > 0"""
    for t, c, k in PLACE_COLUMNS)


MISSING_REQUIRED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, "
    + (" || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in spec.key)
       if spec.key else "CAST(NULL AS VARCHAR)")
    + f" AS row_key, '{c}' AS column_name FROM {name} WHERE {c} IS NULL"
    for name, spec in SOURCE_TABLES.items() for c in dict.fromkeys([*spec.key, *spec.required]))
