"""Physical plan checks for the parts of the flagship report."""

from __future__ import annotations

from fitrelay import jobs
from fitrelay.plans import report as rp
from fitrelay.sources.tables import SourceTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines()
            if "FileScan parquet" in line and f"{table}.parquet" in line]


def test_report_parts_stay_in_the_jvm_and_never_pair_rows(spark, sf_small):
    t = SourceTables(spark, sf_small)
    chosen = rp.chosen_exams(t)
    parts = [chosen, rp._report_columns(t, chosen), jobs.fitness_report_job(spark, sf_small),
             jobs.fitness_report_all_tenants_job(spark, sf_small)]
    for df in parts:
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan, node


def test_scans_are_pruned_and_filtered(spark, sf_small):
    t = SourceTables(spark, sf_small)
    cand = _plan(rp.tenant_candidate_exams(t, 189))
    assert any("EqualTo(company_id,189)" in s for s in _scans(cand, "offices"))
    for s in _scans(cand, "examinations") + _scans(_plan(rp.backfill_history(t)), "examinations"):
        read = s.split("ReadSchema")[1]
        assert "prescription_to_employee" not in read and "transmission_method" not in read
    hist = _plan(rp.backfill_history(t))
    assert any("EqualTo(no_show,0)" in s for s in _scans(hist, "examinations"))
    details = _scans(_plan(rp.exam_test_lists(t)), "examination_details")
    assert details and all("json" not in s.split("ReadSchema")[1] for s in details)
    assert any("IsNull(deleted_at)" in s for s in details)


def test_backfill_never_shuffles_examinations_for_a_small_target_set(spark, sf_small):
    t = SourceTables(spark, sf_small)
    df = rp.chosen_exams(t)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert _scans(plan, "examinations")
    assert "hashpartitioning(assumption_id" not in plan
    assert "hashpartitioning(id" not in plan


def test_choosing_the_latest_exam_reads_no_texts(spark, sf_small):
    scans = _scans(_plan(rp.latest_valid_exam(SourceTables(spark, sf_small))), "examinations")
    assert scans
    for scan in scans:
        read = scan.split("ReadSchema")[1]
        assert "prescription" not in read and "description" not in read


def test_report_is_the_same_beyond_the_broadcast_limits(spark, sf_small, monkeypatch):
    usual = sorted(map(tuple, jobs.fitness_report_job(spark, sf_small).collect()), key=str)
    monkeypatch.setattr(rp, "BROADCAST_MAX_CONTRACTS", 0)
    monkeypatch.setattr(rp, "BROADCAST_MAX_TARGETS", 0)
    assert sorted(map(tuple, jobs.fitness_report_job(spark, sf_small).collect()), key=str) == usual


def test_names_and_keys_of_the_report_need_no_labels_or_tests(spark, sf_small):
    t = SourceTables(spark, sf_small)
    rp.collated_positions(t)
    rp.unsendable_rows(rp.report_people(t))
    rp.fitness_expiring_soon(t)
    assert not {"duties", "duty_has_risk", "examination_details"} & set(t._cache)
