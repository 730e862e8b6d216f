"""Sales files: per-file validation, typed amounts, revenue by city and product, reports.

Validation is two passes that survive a skewed file or city: a grouped count of
bad lines per file (partial aggregation map-side), then a semi join of the
lines with the accepted file ids (a small table Spark broadcasts when its
runtime size allows, else shuffles). Report positions are assigned with
distributed numbering, not a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.numbers import is_decimal_text, is_whole_text, two_decimal_text
from riverbed.functions.text import unicode_strip
from riverbed.functions.ordering import with_positions
from riverbed.operators.zones import RAW, validate_dataset_files

DATASET = "ventes"
TEXT_COLUMNS = ["id_vente", "ville", "produit", "prix", "quantite"]
CLEANED_COLUMNS = ["id_vente", "ville", "produit", "prix", "quantite", "montant"]
LINEAR_TITLE = "Rapport du pipeline Big Data"
PARALLEL_TITLE = "Rapport final du pipeline parallele"
CITY_SECTION = "Chiffre d'affaires par ville"
PRODUCT_SECTION = "Chiffre d'affaires par produit"


def line_is_bad(lines: DataFrame):
    return ~(is_decimal_text(F.col("prix")) & is_whole_text(F.col("quantite")))


def sales_files(listing: DataFrame) -> DataFrame:
    return listing.where((F.col("zone") == RAW) & (F.col("dataset") == DATASET))


def validate_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    return validate_dataset_files(listing, lines, DATASET, line_is_bad(lines))


def amounts(accepted: DataFrame) -> DataFrame:
    """Typed lines with their amount.

    The amount multiplies doubles, so it also holds for a quantity beyond 64
    bits, whose own column is NULL.
    """
    prix = unicode_strip(F.col("prix")).try_cast("double")
    quantite = unicode_strip(F.col("quantite"))
    return accepted.select("file_id", "line_no", "id_vente", "ville", "produit",
                           prix.alias("prix"), quantite.try_cast("long").alias("quantite"),
                           (prix * quantite.try_cast("double")).alias("montant"))


def revenue_by(amounts_df: DataFrame, key: str) -> DataFrame:
    """Revenue per exact key text, with the (file_id, line_no) of the key's first line.

    The lines are hash-aggregated by key and file; only these few rows go
    through the minimum over pairs, for which Spark sorts.
    """
    per_file = amounts_df.groupBy(key, "file_id").agg(F.sum("montant").alias("montant"), F.min("line_no").alias("line_no"))
    return per_file.groupBy(key).agg(
        F.sum("montant").alias("revenue"),
        F.min(F.struct("file_id", "line_no")).alias("first_line"))


def revenue_by_city_and_product(amounts_df: DataFrame) -> DataFrame:
    return amounts_df.groupBy("ville", "produit").agg(
        F.sum("montant").alias("revenue"), F.count(F.lit(1)).alias("n_lines"))


def in_first_appearance_order(revenue: DataFrame, key: str) -> DataFrame:
    """Number the keys 1, 2, ... in the order of their first line."""
    return (with_positions(revenue, [F.col("first_line")])
            .select("position", key, "revenue"))


def revenue_line(name, revenue):
    return F.concat(name, F.lit(" : "), two_decimal_text(revenue), F.lit(" DH"))


def _fixed_lines(texts: list[str], start: int = 1) -> list[tuple[int, str]]:
    return [(start + i, t) for i, t in enumerate(texts)]


def linear_report(spark, city_positions: DataFrame) -> DataFrame:
    """Title, rule, blank line, then '<ville> : <revenue> DH' per city in position order."""
    head = spark.createDataFrame(_fixed_lines([LINEAR_TITLE, "=" * 28, ""]), "position int, line string")
    body = city_positions.select((F.col("position") + 3).cast("int").alias("position"),
                                 revenue_line(F.col("ville"), F.col("revenue")).alias("line"))
    return head.unionByName(body)


def combined_report(spark, city_positions: DataFrame, product_positions: DataFrame) -> DataFrame:
    """City section then product section; product lines start after the counted city lines."""
    head = spark.createDataFrame(_fixed_lines([PARALLEL_TITLE, "=" * 34, "", CITY_SECTION]),
                                 "position int, line string")
    n_cities = city_positions.agg(F.count(F.lit(1))).scalar()
    cities = city_positions.select((F.col("position") + 4).cast("int").alias("position"),
                                   revenue_line(F.col("ville"), F.col("revenue")).alias("line"))
    middle = spark.createDataFrame([(1, ""), (2, PRODUCT_SECTION)], "k int, line string").select(
        (F.col("k") + 4 + n_cities).cast("int").alias("position"), "line")
    products = product_positions.select((F.col("position") + 6 + n_cities).cast("int").alias("position"),
                                        revenue_line(F.col("produit"), F.col("revenue")).alias("line"))
    return head.unionByName(cities).unionByName(middle).unionByName(products)
