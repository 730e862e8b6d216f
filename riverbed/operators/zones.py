"""Lake-zone checks over a file listing: inventory, usage per zone, required inputs and headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The exact header each dataset's CSV files must carry.
EXPECTED_HEADERS = {
    "ventes": ["id_vente", "ville", "produit", "prix", "quantite"],
    "etudiants": ["id_etudiant", "nom", "filiere", "moyenne"],
}
REQUIRED_DATASETS = ["ventes", "etudiants"]
RAW = "raw"


def visible(path: Column) -> Column:
    name = F.element_at(F.split(path, "/"), -1)
    return ~(name.startswith("_") | name.startswith("."))


def file_inventory(listing: DataFrame) -> DataFrame:
    """Visible, non-empty files of a listing with path, zone, dataset, n_bytes, modified_at."""
    return listing.where((F.col("n_bytes") > 0) & visible(F.col("path")))


def inventory_view(inventory: DataFrame) -> DataFrame:
    return inventory.select("path", F.col("n_bytes").alias("length"),
                            F.col("modified_at").alias("modificationTime"))


def zone_usage(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("zone").agg(F.count(F.lit(1)).alias("n_files"),
                                         F.sum("n_bytes").alias("n_bytes"))


def required_datasets(inventory: DataFrame, datasets: list[str] = REQUIRED_DATASETS) -> DataFrame:
    """Files and bytes per required dataset in the raw zone, zero when missing."""
    spark = inventory.sparkSession
    wanted = spark.createDataFrame([(d,) for d in datasets], "dataset string")
    found = (inventory.where((F.col("zone") == RAW) & F.col("dataset").isin(datasets))
             .groupBy("dataset").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_bytes").alias("n_bytes")))
    return (wanted.join(found, "dataset", "left")
            .select("dataset", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
                    F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes")))


class MissingInput(RuntimeError):
    """A required dataset has no file in the raw zone."""


def require_datasets(inventory: DataFrame, datasets: list[str] = REQUIRED_DATASETS) -> DataFrame:
    """The per-dataset summary, or :class:`MissingInput` when a dataset has no file.

    The check collects one row per required dataset - the parameter list, not data.
    """
    summary = required_datasets(inventory, datasets)
    missing = [r["dataset"] for r in summary.collect() if r["n_files"] == 0]
    if missing:
        raise MissingInput(f"no raw input for: {', '.join(missing)}")
    return summary


def header_names(header: Column) -> Column:
    """A CSV header line split on commas, with double quotes around a whole name removed."""
    return F.transform(F.split(header, ",", -1),
                       lambda f: F.when(f.rlike('^".*"$') & (F.length(f) >= 2),
                                        f.substr(F.lit(2), F.length(f) - 2)).otherwise(f))


def header_ok(header: Column, dataset: Column) -> Column:
    expr = None
    for name, cols in EXPECTED_HEADERS.items():
        check = header_names(header) == F.array(*[F.lit(c) for c in cols])
        expr = F.when(dataset == name, check) if expr is None else expr.when(dataset == name, check)
    return F.coalesce(expr, F.lit(False))


def header_audit(listing: DataFrame) -> DataFrame:
    return (listing.where((F.col("zone") == RAW) & F.col("dataset").isin(list(EXPECTED_HEADERS)))
            .select("file_id", "path", "dataset", "header",
                    header_ok(F.col("header"), F.col("dataset")).alias("ok")))


ACCEPTED, REJECTED = "accepted", "rejected"


def validate_dataset_files(listing: DataFrame, lines: DataFrame, dataset: str, is_bad: Column) -> DataFrame:
    """Accept or reject each raw file of ``dataset``: header, at least one line, no bad line.

    Per-file counts are one grouped pass over the lines (partial aggregation
    map-side, so one huge file costs one partial row per input partition);
    lines of unlisted files fall away in the join with the listing.
    """
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(is_bad).alias("n_bad_lines"))
    files = (listing.where((F.col("zone") == RAW) & (F.col("dataset") == dataset))
             .join(per_file, "file_id", "left"))
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    n_bad = F.coalesce(F.col("n_bad_lines"), F.lit(0)).cast("long")
    reason = (F.when(F.col("header").isNull() | (n_lines == 0), F.lit("empty"))
              .when(~header_ok(F.col("header"), F.col("dataset")), F.lit("bad_header"))
              .when(n_bad > 0, F.lit("bad_number")))
    return files.select(
        "file_id", "path",
        F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        reason.alias("reason"), n_lines.alias("n_lines"), n_bad.alias("n_bad_lines"))


def accepted_lines(validation: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of accepted files: a semi join with the (small) accepted file ids."""
    ok = validation.where(F.col("status") == ACCEPTED).select("file_id")
    return lines.join(ok, "file_id", "left_semi")


def quarantine(validation: DataFrame, path: str) -> None:
    """Record each rejected file with its reason."""
    (validation.where(F.col("status") == REJECTED).select("file_id", "path", "reason", "n_bad_lines")
     .write.mode("overwrite").json(path))
