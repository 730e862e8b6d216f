import datetime as dt

from riverbed.plans import daily_sales

HEADER = "id_vente,ville,produit,prix,quantite"
LISTING = "file_id long, path string, zone string, dataset string, modified_at timestamp_ntz, header string"
LINES = "file_id long, line_no int, id_vente string, ville string, produit string, prix string, quantite string, day date"
MONDAY, TUESDAY = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def test_repeated_and_late_runs_count_each_file_once(spark, tmp_path):
    def listed(*files):
        return spark.createDataFrame([(i, f"/{i}.csv", "raw", "ventes", dt.datetime(day.year, day.month, day.day, 23, 59), header)
                                      for i, day, header in files], LISTING)

    lines = spark.createDataFrame([(1, 2, "a", "Sfax", "p", "2", "3", MONDAY), (1, 3, "b", None, "p", "1", "1", MONDAY),
                                   (2, 2, "c", "Sfax", "p", "10", "1", TUESDAY), (3, 2, "d", "Sfax", "p", "x", "1", TUESDAY),
                                   (4, 2, "e", "Sfax", "p", "0.5", "1", MONDAY)], LINES)
    first = [(1, MONDAY, HEADER), (2, TUESDAY, HEADER), (3, TUESDAY, HEADER)]
    books = str(tmp_path / "books")
    for _ in range(2):
        got = daily_sales.book_all_days(listed(*first), lines, books).collect()
        assert sorted(map(tuple, got), key=str) == [
            (MONDAY, "Sfax", 1, 6.0, 6.0), (MONDAY, None, 1, 1.0, 1.0), (TUESDAY, "Sfax", 1, 10.0, 16.0)]
        rejected = spark.read.parquet(f"{books}/rejections").collect()
        assert [(r["file_id"], r["reason"]) for r in rejected] == [(3, "bad_number")]
    daily_sales.book_day(listed(*first, (4, MONDAY, HEADER)), lines, books, MONDAY)
    got = {(r["day"], r["ville"]): r["total_revenue"] for r in daily_sales.running_totals(spark, books).collect()}
    assert got == {(MONDAY, "Sfax"): 6.5, (MONDAY, None): 1.0, (TUESDAY, "Sfax"): 16.5}


def test_no_files(spark, tmp_path):
    empty = daily_sales.book_all_days(spark.createDataFrame([], LISTING), spark.createDataFrame([], LINES), str(tmp_path / "books"))
    assert empty.count() == 0
