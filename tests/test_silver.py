import pytest

from helpers import assert_same_rows, duck
from strata.plans import catalog, silver_sql

BRONZE = ["bronze_clients", "bronze_achats", "bronze_promo"]
CASES = {
    "clients_clean": silver_sql.CLIENTS_CLEAN_SQL,
    "clients_rejected": silver_sql.CLIENTS_REJECTED_SQL,
    "achats_clean": silver_sql.ACHATS_CLEAN_SQL,
    "achats_rejected": silver_sql.ACHATS_REJECTED_SQL,
    "promo_clean": silver_sql.PROMO_CLEAN_SQL,
    "promo_rejected": silver_sql.PROMO_REJECTED_SQL,
    "achats_orphans": silver_sql.ACHATS_ORPHANS_SQL,
    "promo_orphans": silver_sql.PROMO_ORPHANS_SQL,
}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_silver_matches_sql(spark, data_dir, sf, name):
    folder = f"{data_dir}/{sf}"
    expected = duck(folder, BRONZE).execute(CASES[name]).df()
    assert_same_rows(getattr(catalog, name)(spark, folder), expected)


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_quality_report_laws(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    q = {r.metric: r.value for r in catalog.quality_report(spark, folder).collect()}
    assert len(q) == 31
    assert q["clients_total"] == q["clients_clean"] + q["clients_rejected"] + q["clients_deduplicated"]
    for p in ("achats", "promos"):
        assert q[f"{p}_total"] == (q[f"{p}_clean"] + q[f"{p}_rejected"]
                                   + q[f"{p}_deduplicated_exact"] + q[f"{p}_deduplicated_by_id"])
    assert q["achats_clean"] == catalog.achats_clean(spark, folder).count()
    assert q["achats_rejected_fk"] == catalog.achats_orphans(spark, folder).count()
    assert q["promos_rejected_fk"] == catalog.promo_orphans(spark, folder).count()


def test_clean_keys_unique(spark, data_dir):
    folder = f"{data_dir}/odd"
    for name, key in (("clients_clean", "id_client"), ("achats_clean", "id_achat"), ("promo_clean", "promo_id")):
        df = getattr(catalog, name)(spark, folder)
        assert df.count() == df.select(key).distinct().count()
