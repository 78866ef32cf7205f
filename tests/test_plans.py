import contextlib
import io

import pytest

from tidewater.plans import countries, retail
from tidewater.session import read_table, table_path
from tidewater.sources.countries import write_countries_jsonl


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("build", ["enrichment", "city", "both_stores", "reconcile", "known"])
def test_no_cartesian_products(spark, small_dir, tmp_path, build):
    t = retail.load(spark, small_dir)
    if build == "enrichment":
        df = retail.purchase_enrichment(t["purchases"], t["shoppers"], t["products"], t["laptops"])
    elif build == "city":
        df = retail.city_laptops(t["laptops"], t["products"], t["purchases"], t["shoppers"], "Lanford")
    elif build == "both_stores":
        df = retail.buyers_in_both_stores(t["purchases"], "Harbor Mart", "Quill & Co")
    else:
        write_countries_jsonl(read_table(spark, small_dir, "world_countries"), str(tmp_path / "c"))
        job = (countries.country_reconciliation_report_job if build == "reconcile"
               else countries.monthly_means_known_countries_job)
        df = job(spark, table_path(small_dir, "aqi_readings"), str(tmp_path / "c"))
    plan = plan_text(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
