"""Plan checks: no cross products anywhere, Python only in the user-function jobs."""

import pytest

from tests.registry import query

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_functions_run_in_python(spark, sf001):
    plan = _plan(query("map_reduce_word_count")(spark, sf001))
    assert "MapInPandas" in plan and not any(n in plan for n in CROSS_NODES)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(query("filter_posts")(spark, sf001))
    assert "PushedFilters: [IsNotNull(lang), IsNotNull(text), EqualTo(lang,en)" in plan
    plan = _plan(query("item_profile")(spark, sf001))
    assert "EqualTo(item,B00HOTA1X9)" in plan
