"""CSV records and fields against Python's csv module, with stray quotes."""

import csv
import io

from pyspark.sql import functions as F

from lakemart.sources.csv_text import csv_fields, csv_records

TEXTS = ['a,b\n1,5" pipe\n2,7" pipe\n', 'a,b\r\n"x, ""y""\nz",2\r\n', 'tweet_text\nit is 5" long\nplain\n"quoted" tail\n', "a,b\n,\n1,\n", "a"]


def test_fields_equal_those_of_the_csv_module(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    got = rows.select("id", F.posexplode(csv_records(F.col("text"))).alias("at", "record")).select("id", "at", csv_fields(F.col("record")).alias("f"))
    found = {(r["id"], r["at"]): r["f"] for r in got.collect()}
    expected = {(i, at): [v or None for v in record] for i, t in enumerate(TEXTS) for at, record in enumerate(csv.reader(io.StringIO(t, newline="")))}
    assert found == expected
