"""Dashboard views that enrich the school reports with master table attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from schoolsignal.operators.schools import with_master_attributes
from schoolsignal.plans.refresh import get_output_table

MASTER_TABLE = "school_master_enriched"
# Reports exposed as views, each mapped to an optional country filter on the master table.
REPORTS = {
    "registered_schools": None,
    "bra_registered": "BRA",
    "bra_daily": "BRA",
    "mng_registered": "MNG",
    "mng_measurements": "MNG",
}


def register_dashboard_views(
    spark: SparkSession, output_dir: str
) -> dict[str, DataFrame]:
    """Register a ``<report>_dashboard`` view per stored report and return them keyed by report.

    Nothing is written: each temp view joins the stored report to the stored master at query time.
    """
    master = get_output_table(spark, output_dir, MASTER_TABLE)
    views = {}
    for name, country in REPORTS.items():
        report = get_output_table(spark, output_dir, name)
        if master.exists() and report.exists():
            schools = master.read().filter(
                col("iso3_code") == country if country else lit(True)
            )
            views[name] = with_master_attributes(report.read(), schools)
            views[name].createOrReplaceTempView(f"{name}_dashboard")
    return views
