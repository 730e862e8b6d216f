import math
import re

import pytest
from riverbed.plans import sales
from tests.compare import assert_same_rows

GRADE = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))")
EXPECTED = ["id_etudiant", "nom", "filiere", "moyenne"]


def header_names(h):
    return [f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f for f in h.split(",")]


def same(a, b):
    return a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b))


def test_sales_validation_still_matches(spark, tables_odd):
    assert_same_rows(sales.sales_validation(spark, tables_odd), sales.SALES_VALIDATION_SQL, tables_odd)
