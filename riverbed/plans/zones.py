"""Ready-to-run lake-zone jobs over the landing listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators import zones as ops
from riverbed.sources.tables import read_table


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def file_inventory(spark, tables_dir):
    return ops.inventory_view(ops.file_inventory(listing(spark, tables_dir)))


def zone_usage(spark, tables_dir):
    return ops.zone_usage(ops.file_inventory(listing(spark, tables_dir)))


def require_datasets(spark, tables_dir):
    return ops.require_datasets(ops.file_inventory(listing(spark, tables_dir)))


def header_audit(spark, tables_dir):
    return ops.header_audit(listing(spark, tables_dir))


_VISIBLE = "n_bytes > 0 AND NOT regexp_matches(string_split(path, '/')[-1], '^[_.]')"
FILE_INVENTORY_SQL = (f"SELECT path, n_bytes AS length, modified_at AS modificationTime "
                      f"FROM landed_files WHERE {_VISIBLE}")
ZONE_USAGE_SQL = (f"SELECT zone, count(*) AS n_files, sum(n_bytes) AS n_bytes FROM landed_files "
                  f"WHERE {_VISIBLE} GROUP BY zone")
REQUIRE_DATASETS_SQL = f"""
SELECT d.dataset, count(f.path) AS n_files, CAST(coalesce(sum(f.n_bytes), 0) AS BIGINT) AS n_bytes
FROM (VALUES ('ventes'), ('etudiants')) d(dataset)
LEFT JOIN (SELECT * FROM landed_files WHERE zone = 'raw' AND {_VISIBLE}) f ON f.dataset = d.dataset
GROUP BY d.dataset
"""
HEADER_AUDIT_SQL = """
SELECT file_id, path, dataset, header,
       coalesce(list_transform(string_split(header, ','),
                lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN x[2:-2] ELSE x END)
                = CASE dataset WHEN 'ventes' THEN ['id_vente', 'ville', 'produit', 'prix', 'quantite']
                               ELSE ['id_etudiant', 'nom', 'filiere', 'moyenne'] END, false) AS ok
FROM landed_files
WHERE zone = 'raw' AND dataset IN ('ventes', 'etudiants')
"""
