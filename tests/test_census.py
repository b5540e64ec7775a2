"""Census plans on small reports made up for the tests."""

from datetime import datetime

from tabulon.plans import census


def test_implausible_reports_against_each_citys_median(spark, tmp_path):
    at = datetime(2026, 3, 1)
    people = {"Ulm": [10, 10, 20, 20, 1501, 1500], "Bonn": [7, 70_000], "Kiel": [0, -5, 1, 1, 101, None]}
    rows = [(i, "DEU", None, city, n) for i, (city, n) in enumerate((c, n) for c in people for n in people[c])]
    rows = [(*row, at) for row in rows + rows[:5]]
    schema = "rec_id long, country string, state string, city string, population int, reported_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/census_rows.parquet")
    found = census.census_implausible_reports(spark, str(tmp_path), factor=75).collect()
    assert sorted((r.city, r.population, r.median) for r in found) == [("Kiel", 101, 1.0), ("Ulm", 1501, 20.0)]
