"""Larger tables make more tasks, not larger ones."""

from __future__ import annotations

from dialstat.operators.calls import call_file_quality_report, clean_call_records, quarantine_call_records
from dialstat.plans import catalog

COLUMNS = "from_phone_number string, to_phone_number string, start_time string, call_duration string, imei string, location string, source_file string"


def made_up_calls(spark):
    rows = [
        (f"09{k % 7}" if k % 11 else None, f"08{k % 3}", f"{k % 5 + 1}/3/2024 8:0:{k % 9}", ("60", "60s", "x")[k % 3], f"0{k % 4}", "A" if k % 5 else None, "call_histories_20240303.csv")
        for k in range(400)
    ]
    return spark.createDataFrame(rows + rows[:50], COLUMNS)


def bag(df):
    return sorted(map(str, df.collect()))


def test_finding_repeats_takes_as_many_tasks_as_the_table_calls_for(spark, tmp_path, monkeypatch):
    for name in (catalog.CALL_RECORDS, catalog.LATER_CALLS):
        made_up_calls(spark).coalesce(1).write.parquet(catalog.table_path(str(tmp_path), name))
    cleaned = [catalog.clean_calls, catalog.clean_calls_of_both_months]
    expected = [bag(clean(spark, str(tmp_path))) for clean in cleaned]
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = catalog.bytes_in(spark, [catalog.table_path(str(tmp_path), catalog.CALL_RECORDS)])
    monkeypatch.setattr(catalog, "TASK_BYTES", size // (usual + 3))
    for clean, rows in zip(cleaned, expected, strict=True):
        assert clean(spark, str(tmp_path)).rdd.getNumPartitions() > usual
        assert bag(clean(spark, str(tmp_path))) == rows


def test_gathered_calls_give_the_same_quarantine_and_report(spark):
    raw, by = made_up_calls(spark), [5, *catalog.UNCHANGED]
    assert bag(clean_call_records(raw, gather_by=by)) == bag(clean_call_records(raw))
    assert bag(call_file_quality_report(raw, by)) == bag(call_file_quality_report(raw))
    for gathered, usual in zip(quarantine_call_records(raw, by), quarantine_call_records(raw), strict=True):
        assert bag(gathered) == bag(usual)
