"""Masked copies: every detail replaced alike everywhere, and reports that give the same answers."""

from __future__ import annotations

import datetime as dt
import glob
import re

import pytest

from lakeworks.plans import masking, retail
from row_checks import rows_of

SECRET = "made up for this test"
# Made-up people with shared e-mails, names in several cases, blanks and odd white space.
CUSTOMERS = [(1, "Ann", "Lee", "a@x", dt.date(2022, 1, 2), "MA"), (2, None, None, "b@x", None, None),
             (3, "ANN marie", "O'Neil", None, None, "TX"), (4, "", "lee", "A@X", None, "")]
PROFILES = [("a@x", "Bob  Lee", "Bob", "Lee", "NY", dt.date(1990, 5, 6), "+1 (2) 3"), ("b@x", "ann\tLEE Jr", "ann", "LEE", "OH", None, None),
            ("c@x", "É", "É", None, None, dt.date(2000, 1, 1), "")]


@pytest.fixture()
def people(spark):
    return (spark.createDataFrame(CUSTOMERS, "client_id long, first_name string, last_name string, email string, "
                                             "registration_date date, state string"),
            spark.createDataFrame(PROFILES, "email string, full_name string, first_name string, last_name string, "
                                            "state string, birth_date date, phone_number string"))


def exchanged(rows, copies) -> dict[str, dict[str, str]]:
    """The replacement of every value by kind; fails where a value has two."""
    found = {kind: {} for kind in masking.KINDS}
    for row, copy in zip(rows, copies, strict=True):
        for name, kind in masking.COLUMN_KINDS.items():
            if name in row and row[name]:
                split = (lambda text: re.split(r"([ \t]+)", text)) if kind == "name" else lambda text: [text]
                for old, new in zip(split(row[name]), split(copy[name]), strict=True):
                    if old.strip():
                        assert found[kind].setdefault(old.lower(), new) == new and old.lower() != new.lower()
                    else:
                        assert old == new
            elif name in row:
                assert row[name] == copy[name]
    return found


def test_replacements(people):
    both = {kind: {} for kind in masking.KINDS}
    for table in people:
        copies = masking.masked(table, SECRET).collect()
        rows = table.collect()
        for kind, pairs in exchanged([r.asDict() for r in rows], [c.asDict() for c in copies]).items():
            assert all(both[kind].setdefault(old, new) == new for old, new in pairs.items())
        kept = lambda row: [row[name] for name in ("client_id", "registration_date", "state") if name in row]
        assert [kept(r) for r in rows] == [kept(c) for c in copies]
    assert all(len(set(pairs.values())) == len(pairs) for pairs in both.values())
    assert [r.birth_date for r in copies] == [dt.date(1990, 1, 1), None, dt.date(2000, 1, 1)]
    other = masking.masked(people[0], "another secret").first()
    assert other.email != both["email"]["a@x"] and other.first_name != both["name"]["ann"]


def test_gold_of_the_copies_is_the_masked_gold(people, workdir):
    gold = masking.write_masked_copy(*people, SECRET, workdir)
    assert rows_of(gold) == rows_of(masking.masked(retail.gold_profiles_enriched(*people), SECRET))


def test_secret_is_needed_and_written_nowhere(people, workdir, capsys):
    for missing in ("", None):
        with pytest.raises(ValueError):
            masking.write_masked_copy(*people, missing, workdir)
    assert not glob.glob(f"{workdir}/*")
    masking.write_masked_copy(*people, SECRET, workdir)
    masking.masked(people[0], SECRET).explain("extended")
    files = [path for path in glob.glob(f"{workdir}/**", recursive=True) if path.endswith(".parquet") and "part-" in path]
    assert files and not any(SECRET.encode() in open(path, "rb").read() for path in files)
    assert SECRET not in capsys.readouterr().out
