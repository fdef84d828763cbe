"""Customer history jobs against reference SQL, and the incremental merge's guarantees."""

from __future__ import annotations

import pytest

from row_checks import duck_rows, rows_of
from lakeworks.plans import customer_history as H
from lakeworks.plans import customer_history_sql as S
from lakeworks.plans import retail
from lakeworks.session import load_table

CASES = {
    "customer_snapshot_changes": (H.customer_snapshot_changes_job, S.CUSTOMER_SNAPSHOT_CHANGES),
    "customer_history_scd2": (H.customer_history_scd2_job, S.CUSTOMER_HISTORY_SCD2),
    "customers_dropped_from_latest": (H.customers_dropped_from_latest_job, S.CUSTOMERS_DROPPED_FROM_LATEST),
    "new_customers_per_snapshot": (H.new_customers_per_snapshot_job, S.NEW_CUSTOMERS_PER_SNAPSHOT),
    "customers_without_profile": (H.customers_without_profile_job, S.CUSTOMERS_WITHOUT_PROFILE),
    "profile_email_conflicts": (H.profile_email_conflicts_job, S.PROFILE_EMAIL_CONFLICTS),
}


def _norm(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    root = f"{data_root}/{scale}"
    assert _norm(rows_of(job(spark, root))) == _norm(duck_rows(root, sql))


def test_upsert_reprocessing_is_a_noop(spark, sf001, workdir):
    snaps = load_table(spark, sf001, "customer_snapshots")
    names = sorted(r[0] for r in snaps.select("snapshot_dir").distinct().collect())
    up = H.CustomerUpsert(spark, f"{workdir}/u")
    first = rows_of(up.merge(snaps, names[:2]))
    versions = up._versions()
    assert rows_of(up.merge(snaps, names[:2])) == first
    assert up._versions() == versions
    # Older dumps after newer ones never replace a newer row.
    rows_of(up.merge(snaps, names[2:]))
    assert rows_of(up.table()) == rows_of(retail.customers_silver(snaps))
