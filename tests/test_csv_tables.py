"""Loading a folder of CSV exports without knowing its tables."""

from __future__ import annotations

import pytest

from lakeworks.plans.csv_tables import load_csv_exports


def test_types_and_values(spark, workdir):
    # Made-up exports: one plain file, one folder of parts, and a file that is no export.
    with open(f"{workdir}/odd 1.csv", "w") as out:
        out.write('id,"a, b",price,at,empty,huge\n1," x ""y""\nz",1.50,2022-01-01 00:00:00,,123456789012345678901\n'
                  '-2,"",3,"2022-02-03 04:05:06","",2\n,,,,,\n')
    open(f"{workdir}/notes.txt", "w").close()
    spark.createDataFrame([("1", "2022-02-30 00:00:00")], "n string, t string").write.option("header", "true").csv(
        f"{workdir}/parts.csv")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in load_csv_exports(spark, workdir).collect()}
    assert found == {
        ("odd 1", "id"): (1, "integer", 3, 2), ("odd 1", "a, b"): (2, "text", 3, 1), ("odd 1", "price"): (3, "number", 3, 2),
        ("odd 1", "at"): (4, "timestamp", 3, 2), ("odd 1", "empty"): (5, "text", 3, 0), ("odd 1", "huge"): (6, "integer", 3, 2),
        ("parts", "n"): (1, "integer", 1, 1), ("parts", "t"): (2, "text", 1, 1)}
    rows = spark.table("`odd 1`").collect()
    assert rows[0]["a, b"] == ' x "y"\nz' and rows[0]["huge"] == 123456789012345678901 and rows[1]["price"] == 3.0
    assert rows[2]["id"] is None


def test_folder_without_exports(spark, workdir):
    with pytest.raises(ValueError):
        load_csv_exports(spark, workdir)
