"""The usual spelling of names that differ by case, outer white space or one typing error.

Names are looked up by what is left of them when one character is taken out. Two
names that one change makes equal share such a rest, so no name is compared with
all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import unicode_strip


def name_counts(kind: str, *columns: tuple[DataFrame, str]) -> DataFrame:
    """``kind``, ``name`` and ``n_rows`` of all different texts in the given columns, taken together."""
    counts = [rows.groupBy(F.col(column).alias("name")).agg(F.count("*").alias("n_rows")) for rows, column in columns]
    together = counts[0]
    for more in counts[1:]:
        together = together.unionAll(more)
    return together.where("name IS NOT NULL").groupBy(F.lit(kind).alias("kind"), "name").agg(F.sum("n_rows").alias("n_rows"))


def one_change(a: Column, b: Column) -> Column:
    """Whether inserting, deleting or replacing a character or swapping two neighbours makes two different texts equal."""
    at = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = F.exists(at, lambda k: F.concat(F.substr(a, F.lit(1), k - 1), F.substr(a, k + 1, F.lit(1)), F.substr(a, k, F.lit(1)), F.substr(a, k + 2)) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped)


def usual_spellings(names: DataFrame) -> DataFrame:
    """The most used alike name for each name that has one with more rows, or as many and first in order.

    Names that become equal in upper case and without outer white space are
    compared once, through the most used of them.
    """
    names = names.withColumn("form", unicode_strip(F.upper("name")))
    order = F.struct(-F.col("n_rows"), F.col("name"))
    forms = names.groupBy("kind", "form").agg(F.min(order).alias("best"))
    at = F.sequence(F.lit(1), F.length("form"))
    without = F.transform(at, lambda k: F.concat(F.substr("form", F.lit(1), k - 1), F.substr("form", k + 1)))
    rests = forms.withColumn("rest", F.explode(F.array_distinct(F.concat(F.array("form"), F.when(F.length("form") > 0, without).otherwise(F.array())))))
    other = rests.select("kind", "rest", F.col("form").alias("other"), F.col("best").alias("other_best"))
    near = (rests.join(other, ["kind", "rest"]).where((F.col("form") != F.col("other")) & one_change(F.col("form"), F.col("other")))
            .groupBy("kind", "form").agg(F.min("other_best").alias("near")))
    best = F.least("best", "near")  # skips NULL
    found = names.join(forms.join(near, ["kind", "form"], "left").select("kind", "form", "best", best.alias("usual")), ["kind", "form"])
    return (found.where(F.col("usual") < order)
            .select("kind", "name", "n_rows", F.col("usual.name").alias("suggestion"), (F.col("usual") != F.col("best")).cast("int").alias("n_changes")))
