"""Number formatting and parsing expressions against Python equivalents."""

import random

import numpy as np
from pyspark.sql import functions as F

from sparkmining.functions.formatting import half_up_thousandths, plain_decimal
from sparkmining.functions.parsing import doc_name, finite_decimal, java_trim, strip_one_cr


def test_plain_decimal_is_shortest_round_trip(spark):
    rnd = random.Random(3)
    values = [8.0, 0.0, -0.0, 1e7, 12345678.5, 2.5e-4, 1.0e-10, -3.75, 0.1, 1 / 3, 123456789012.0, 1e22, 5e-324]
    values += [rnd.uniform(-1e9, 1e9) for _ in range(200)] + [10 ** rnd.uniform(-12, 15) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", plain_decimal("x").alias("s")).collect():
        s = row["s"]
        assert "E" not in s and "e" not in s and "." in s and not s.endswith(".")
        assert float(s) == row["x"]
        if row["x"] not in (1e22,):
            ref = np.format_float_positional(row["x"], unique=True, trim="0")
            assert float(ref) == float(s) and len(s.lstrip("-")) <= len(ref.lstrip("-")) + 1


def test_half_up_thousandths(spark):
    cases = [(17, 16, "1.063"), (3, 2, "1.500"), (1, 3, "0.333"), (2, 3, "0.667"), (1, 8, "0.125"), (1, 16, "0.063")]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    got = [r[0] for r in df.select(half_up_thousandths("n", "d")).collect()]
    assert got == [c[2] for c in cases]


def test_parsing_helpers(spark):
    df = spark.createDataFrame(
        [("x\r", " \t5.5\u0001 ", "a.txt.segmented"), ("x\r\r", "1e3", "b.TXT.segmented"), ("x", "1.", "c.Txt.segmented"),
         ("", ".5", "d.txt.segmented.bak"), ("\r", "-", "e.txt")],
        "a string, b string, c string",
    )
    rows = df.select(strip_one_cr("a"), finite_decimal(java_trim("b")), doc_name("c")).collect()
    assert [tuple(r) for r in rows] == [
        ("x", 5.5, "a"), ("x\r", 1000.0, "b"), ("x", 1.0, "c.Txt.segmented"), ("", 0.5, "d.txt.segmented.bak"),
        ("", None, "e.txt"),
    ]
