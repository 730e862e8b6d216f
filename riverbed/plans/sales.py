"""Ready-to-run sales jobs: validation, amounts, revenue, keyed JSON results and text reports.

The linear run and the forked run write their outputs (quarantine, cleaned
CSV, keyed JSON results, report) under a fresh folder of the session's
checkpoint root and return what they computed, read back from those outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from riverbed.operators import sales as ops
from riverbed.operators.zones import MissingInput, accepted_lines, quarantine
from riverbed.session import work_dir
from riverbed.sources.csv import write_csv
from riverbed.sources.lake import path_exists, read_keyed_json, write_keyed_json, write_text_report
from riverbed.sources.tables import read_table, write_once


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_rows")


def _validation(spark, tables_dir):
    return ops.validate_files(listing(spark, tables_dir), lines(spark, tables_dir))


def _amounts(spark, tables_dir, validation=None):
    validation = validation if validation is not None else _validation(spark, tables_dir)
    return ops.amounts(accepted_lines(validation, lines(spark, tables_dir)))


def sales_validation(spark, tables_dir):
    validation = _validation(spark, tables_dir)
    quarantine(validation, f"{work_dir(spark, 'sales-quarantine')}/quarantine")
    return validation


def sales_amounts(spark, tables_dir):
    return _amounts(spark, tables_dir)


def revenue_by_city_and_product(spark, tables_dir):
    return ops.revenue_by_city_and_product(_amounts(spark, tables_dir))


CITY_RESULT_SCHEMA = StructType([StructField("ville", StringType()), StructField("revenue", DoubleType()),
                                 StructField("position", IntegerType())])
PRODUCT_RESULT_SCHEMA = StructType([StructField("produit", StringType()), StructField("revenue", DoubleType()),
                                    StructField("position", IntegerType())])


def _saved_positions(spark, amounts_df, key, schema, path):
    positions = ops.in_first_appearance_order(ops.revenue_by(amounts_df, key), key)
    write_keyed_json(positions.select(key, "revenue", "position"), path)
    if not path_exists(spark, path):
        raise RuntimeError(f"saved result missing at {path}")
    return read_keyed_json(spark, path, schema).select("position", key, "revenue")


def revenue_json_roundtrip(spark, tables_dir):
    out = work_dir(spark, "sales-json")
    return _saved_positions(spark, _amounts(spark, tables_dir), "ville", CITY_RESULT_SCHEMA,
                            f"{out}/revenue_by_ville")


def _require_input(spark, tables_dir):
    if ops.sales_files(listing(spark, tables_dir)).limit(1).count() == 0:
        raise MissingInput("no raw sales input")


def _validated_once(spark, tables_dir, out):
    """Validate, quarantine rejected files, and keep the accepted, typed lines for all later steps."""
    _require_input(spark, tables_dir)
    validation = write_once(_validation(spark, tables_dir), f"{out}/validation")
    quarantine(validation, f"{out}/quarantine")
    return write_once(_amounts(spark, tables_dir, validation), f"{out}/amounts")


def _linear(spark, tables_dir):
    out = work_dir(spark, "sales-linear")
    amounts_df = _validated_once(spark, tables_dir, out)
    write_csv(amounts_df.select(*ops.CLEANED_COLUMNS), f"{out}/cleaned", mode="overwrite")
    cities = _saved_positions(spark, amounts_df, "ville", CITY_RESULT_SCHEMA, f"{out}/revenue_by_ville")
    report = ops.linear_report(spark, cities)
    write_text_report(report, f"{out}/report")
    return cities, report


def sales_linear_run(spark, tables_dir):
    cities, _ = _linear(spark, tables_dir)
    return cities.select("ville", "revenue")


def sales_report(spark, tables_dir):
    _, report = _linear(spark, tables_dir)
    return report


def _parallel(spark, tables_dir):
    out = work_dir(spark, "sales-parallel")
    amounts_df = _validated_once(spark, tables_dir, out)
    cities = _saved_positions(spark, amounts_df, "ville", CITY_RESULT_SCHEMA, f"{out}/revenue_by_ville")
    products = _saved_positions(spark, amounts_df, "produit", PRODUCT_RESULT_SCHEMA, f"{out}/revenue_by_produit")
    report = ops.combined_report(spark, cities, products)
    write_text_report(report, f"{out}/report")
    return cities, products, report


def sales_parallel_run(spark, tables_dir):
    cities, products, _ = _parallel(spark, tables_dir)
    return (cities.select(F.lit("ville").alias("dimension"), F.col("ville").alias("name"), "revenue")
            .unionByName(products.select(F.lit("produit").alias("dimension"),
                                         F.col("produit").alias("name"), "revenue")))


def sales_combined_report(spark, tables_dir):
    _, _, report = _parallel(spark, tables_dir)
    return report


_OK_HEADER = "header = 'id_vente,ville,produit,prix,quantite'"
_NUM = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_INT = r"\s*[+-]?[0-9]+\s*"
_BAD = (f"NOT (coalesce(regexp_full_match(prix, '{_NUM}'), false) "
        f"AND coalesce(regexp_full_match(quantite, '{_INT}'), false))")
SALES_VALIDATION_SQL = f"""
WITH f AS (SELECT * FROM landed_files WHERE zone = 'raw' AND dataset = 'ventes'),
s AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE {_BAD}) AS n_bad_lines
      FROM sales_rows GROUP BY file_id),
j AS (SELECT f.file_id, f.path, f.header, coalesce(s.n_lines, 0) AS n_lines,
             coalesce(s.n_bad_lines, 0) AS n_bad_lines FROM f LEFT JOIN s USING (file_id)),
r AS (SELECT *, CASE WHEN header IS NULL OR n_lines = 0 THEN 'empty'
                     WHEN NOT ({_OK_HEADER}) THEN 'bad_header'
                     WHEN n_bad_lines > 0 THEN 'bad_number' END AS reason FROM j)
SELECT file_id, path, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       n_lines, n_bad_lines FROM r
"""
SALES_AMOUNTS_SQL = f"""
SELECT file_id, line_no, id_vente, ville, produit, CAST(trim(prix) AS DOUBLE) AS prix,
       CAST(trim(quantite) AS BIGINT) AS quantite,
       CAST(trim(prix) AS DOUBLE) * CAST(trim(quantite) AS BIGINT) AS montant
FROM sales_rows
WHERE file_id IN (SELECT file_id FROM ({SALES_VALIDATION_SQL}) WHERE status = 'accepted')
"""
REVENUE_BY_CITY_AND_PRODUCT_SQL = (f"SELECT ville, produit, sum(montant) AS revenue, count(*) AS n_lines "
                                   f"FROM ({SALES_AMOUNTS_SQL}) GROUP BY ville, produit")
SALES_LINEAR_RUN_SQL = f"SELECT ville, sum(montant) AS revenue FROM ({SALES_AMOUNTS_SQL}) GROUP BY ville"
REVENUE_JSON_ROUNDTRIP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY min(file_id * 1000000000 + line_no)) AS INTEGER) AS position,
       ville, sum(montant) AS revenue
FROM ({SALES_AMOUNTS_SQL}) GROUP BY ville
"""
SALES_PARALLEL_RUN_SQL = (f"SELECT 'ville' AS dimension, ville AS name, sum(montant) AS revenue "
                          f"FROM ({SALES_AMOUNTS_SQL}) GROUP BY ville UNION ALL "
                          f"SELECT 'produit', produit, sum(montant) FROM ({SALES_AMOUNTS_SQL}) GROUP BY produit")
