"""Physical plans: the default path stays on the JVM and shuffles no page bodies."""

import os
import re

import pytest

from chipbook.operators import positions as pos
from chipbook.operators import put_call as pc
from chipbook.plans import folder, rejects


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def operators_of(df):
    """(name, details) of every operator in the formatted plan."""
    jvm = df.sparkSession._jvm
    text = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"^\(\d+\) (.+)\n((?:.+\n?)*)", text, re.M)


def shuffled_columns(df):
    """The columns that shuffles by key carry; spreading a small scan over the cores isn't one."""
    found = set()
    for name, details in operators_of(df):
        if name.startswith("Exchange") and "RoundRobin" not in details:
            found |= set(re.findall(r"(\w+)#\d+", details.splitlines()[0]))
    return found


QUERIES = {
    "put_call_page_rows": lambda landed, products: pc.put_call_page_rows(landed),
    "keep_last_write": lambda landed, products: pc.keep_last_write(landed),
    "position_page_rows": pos.position_page_rows,
    "page_rejects": rejects.page_rejects,
    "fetch_retry_stats": rejects.fetch_retry_stats,
}


@pytest.mark.parametrize("name", QUERIES)
def test_bodies_are_read_once_and_not_shuffled(spark, data_dir, name):
    path = os.path.join(data_dir, "sf0.01")
    df = QUERIES[name](folder.landed(spark, path), folder.products(spark, path))
    assert "EvalPython" not in plan_of(df)
    columns = shuffled_columns(df)
    assert "page_id" in columns and not columns & {"body", "text"}
    sources = [re.findall(r"EqualTo\(source,(\w+)\)", details) for name, details in operators_of(df)
               if name.startswith("Scan parquet") and "body" in details.splitlines()[0]]
    assert sources and len(sources) == len({*map(tuple, sources)})


def test_a_shuffled_body_is_noticed(spark, data_dir):
    landed = folder.landed(spark, os.path.join(data_dir, "sf0.01"))
    assert "body" in shuffled_columns(landed.repartition("page_id"))


def test_filters_reach_the_scan(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    plan = plan_of(folder.position_page_rows(spark, path))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,positions)]" in plan
    assert "ReadSchema: struct<page_id:bigint,source:string,fetched_at:timestamp,body:binary>" in plan
