"""Clean-up of names that people type: stations of trips and cities of sales."""

from __future__ import annotations

from riverbed.operators.spellings import name_counts, usual_spellings
from riverbed.sources.tables import read_table


def name_spellings(spark, tables_dir):
    """The usual spelling for station and city names that differ by case, spaces or one typing error."""
    trips, sales = read_table(spark, tables_dir, "rentals"), read_table(spark, tables_dir, "sales_rows")
    return usual_spellings(name_counts("station", (trips, "start_station"), (trips, "end_station"))
                           .unionAll(name_counts("ville", (sales, "ville"))))
