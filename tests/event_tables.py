"""Small feed tables for tests, appended file by file as feeds would land. All events are made up."""

import datetime as dt
import os

from surgecast.schemas import DRUG_SEIZURES, ED_VISITS, EMS_RUNS, NALOXONE_KITS, ZIP_PROFILES

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
ZIPS = ["60001", "60002", "60003"]


def ems(hours, zip_code, n=0, outcome="survived", received=None):
    t = T0 + dt.timedelta(hours=hours)
    return (t, zip_code, "opioid_overdose", True, outcome, float(n), T0 + dt.timedelta(hours=hours if received is None else received))


def ed(hours, zip_code, n=0, disposition="discharged", received=None):
    t = T0 + dt.timedelta(hours=hours)
    return (t, zip_code, "T40.4X1A", disposition, float(n), T0 + dt.timedelta(hours=hours if received is None else received))


def append(spark, folder, events):
    tables = (("ems_runs", [r for r in events if len(r) == 7], EMS_RUNS), ("ed_visits", [r for r in events if len(r) == 6], ED_VISITS),
              ("naloxone_kits", [], NALOXONE_KITS), ("drug_seizures", [], DRUG_SEIZURES))
    for name, rows, schema in tables:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def write_zips(spark, folder):
    zips = [(z, 41.0, -87.0, 1.0, 1.0, 1.0, 1.0, 10, 0.5, False) for z in ZIPS]
    spark.createDataFrame(zips, ZIP_PROFILES).write.parquet(os.path.join(folder, "zip_profiles.parquet"))
