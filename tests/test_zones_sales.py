import pytest

from riverbed.operators.zones import MissingInput, require_datasets
from riverbed.plans import sales, zones
from tests.compare import assert_same_rows

CASES = [
    (zones, "file_inventory", zones.FILE_INVENTORY_SQL),
    (zones, "zone_usage", zones.ZONE_USAGE_SQL),
    (zones, "require_datasets", zones.REQUIRE_DATASETS_SQL),
    (zones, "header_audit", zones.HEADER_AUDIT_SQL),
    (sales, "sales_validation", sales.SALES_VALIDATION_SQL),
    (sales, "sales_amounts", sales.SALES_AMOUNTS_SQL),
    (sales, "revenue_by_city_and_product", sales.REVENUE_BY_CITY_AND_PRODUCT_SQL),
    (sales, "sales_linear_run", sales.SALES_LINEAR_RUN_SQL),
    (sales, "revenue_json_roundtrip", sales.REVENUE_JSON_ROUNDTRIP_SQL),
    (sales, "sales_parallel_run", sales.SALES_PARALLEL_RUN_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_match_sql(spark, request, which, module, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(module, name)(spark, tables), sql, tables, tol=1e-9)


def test_missing_dataset_fails(spark):
    inv = spark.createDataFrame([("/lake/raw/ventes/a.csv", "raw", "ventes", 10)],
                                "path string, zone string, dataset string, n_bytes long")
    with pytest.raises(MissingInput):
        require_datasets(inv)


def test_reports(spark, tables_small):
    from tests.compare import duckdb_result
    _, cities = duckdb_result(sales.REVENUE_JSON_ROUNDTRIP_SQL, tables_small)
    rep = [r["line"] for r in sales.sales_report(spark, tables_small).orderBy("position").collect()]
    assert rep[:3] == ["Rapport du pipeline Big Data", "=" * 28, ""]
    assert [line.split(" : ")[0] for line in rep[3:]] == [c[1] for c in sorted(cities)]
    for line in rep[3:]:
        num = line.split(" : ")[1][:-3]
        assert line.endswith(" DH") and "e" not in num and 1 <= len(num.split(".")[1]) <= 2
    combined = sales.sales_combined_report(spark, tables_small).orderBy("position").collect()
    assert [r["position"] for r in combined] == list(range(1, len(combined) + 1))
    text = [r["line"] for r in combined]
    assert text[:4] == ["Rapport final du pipeline parallele", "=" * 34, "", "Chiffre d'affaires par ville"]
    k = 4 + len(cities)
    assert text[k:k + 2] == ["", "Chiffre d'affaires par produit"]


def test_revenue_text_rule(spark):
    from pyspark.sql import functions as F
    from riverbed.functions.numbers import two_decimal_text
    df = spark.createDataFrame([(23500.0,), (1234.5,), (1234.567,), (0.005,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(two_decimal_text(F.col("x"))).collect()]
    assert got == ["23500.0", "1234.5", "1234.57", "0.01", "-2.5"]
