"""Full refresh: rebuild every stored stage of the chain, in order, into a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.operators import alerts as A
from meterlab.operators import ingest as I
from meterlab.plans.chain import Chain
from meterlab.plans.workspace import fresh_folder


def full_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run ingest, rollup, features, split, baselines, store, residuals and alerts in order.

    Everything is rebuilt into ``warehouse`` (a new folder by default), so a refresh never reads
    a stale stage. Returns one row per stage with the rows it stored; only those counts reach
    the driver.
    """
    chain = Chain(spark, root, warehouse or fresh_folder(spark, root, "refresh"))
    stages = [
        ("readings", chain.readings),
        ("quarantine", chain.quarantine),
        ("hourly", chain.hourly),
        ("features", chain.features),
        ("split", chain.split),
        ("batch_report", chain.batch_report),
    ]
    counts = [(name, build().count()) for name, build in stages]
    chain.store().append(chain.persistence())
    chain.store().append(chain.ffill())
    counts.append(("prediction_store", chain.store().read().count()))
    for name, build in [("residuals", chain.residuals), ("thresholds", chain.thresholds),
                        ("alerts", chain.alerts), ("incidents", chain.incidents)]:
        counts.append((name, build().count()))
    audit = I.ingest_audit(chain.raw("meter_readings"), chain.raw("landed_files"))
    counts.append(("files_with_count_mismatch",
                   audit.where(F.col("count_matches") == 0).count()))
    report = chain.stage("alert_report", lambda: A.alert_summary(chain.alerts()))
    counts.append(("alert_report", report.count()))
    return spark.createDataFrame(counts, "stage string, n_rows long")
