"""Physical-plan checks: the jobs run as the plans they were designed to be."""

import pytest

from ledgerwise.plans import graph as graph_jobs
from ledgerwise.plans import ledger as ledger_jobs
from ledgerwise.plans import people as people_jobs
from ledgerwise.plans import text as text_jobs


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_band_join_is_an_equi_join(spark, sf_dir):
    plan = _formatted(people_jobs.age_band_pairs(spark, sf_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EqualTo(sex,M)" in plan and "EqualTo(sex,F)" in plan


def test_band_join_gathers_neither_side(spark, sf_dir):
    assert "Broadcast" not in _formatted(people_jobs.age_band_pairs(spark, sf_dir))


PYTHON_FREE = [
    (ledger_jobs, "daily_balance"), (ledger_jobs, "account_daily_balance"), (ledger_jobs, "top_debits"),
    (ledger_jobs, "long_descriptions"), (text_jobs, "top_words"), (text_jobs, "anagram_job"),
    (text_jobs, "consonant_run_job"), (text_jobs, "translate_lines"), (graph_jobs, "top_active"),
    (people_jobs, "teen_flag"), (people_jobs, "name_lengths"),
]


@pytest.mark.parametrize("module,name", PYTHON_FREE)
def test_no_python_evaluation(spark, sf_dir, module, name):
    plan = _formatted(getattr(module, name)(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_ledger_keeps_one_copy_per_task_before_the_shuffle(spark, sf_dir):
    plan = _formatted(ledger_jobs.daily_totals(spark, sf_dir))
    assert plan.count("WindowGroupLimit") >= 2
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "desc" not in read and "account_id" not in read


def test_top_k_needs_no_full_sort(spark, sf_dir):
    plan = _formatted(ledger_jobs.top_credits(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _formatted(people_jobs.teen_filter(spark, sf_dir).select("person_id"))
    assert "ReadSchema: struct<person_id:bigint,age:int>" in plan


def test_work_root_follows_checkpoint_setting(spark):
    from ledgerwise.session import CHECKPOINT_CONF, new_work_dir, work_root

    root = work_root(spark)
    assert spark.conf.get(CHECKPOINT_CONF) == root
    assert new_work_dir(spark, "x").startswith(root)
    assert new_work_dir(spark, "x") != new_work_dir(spark, "x")
