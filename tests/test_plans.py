"""Plan shape, partitioning independence, round trips and empty inputs."""

import datetime as dt


from postlens.operators import collocations as C
from postlens.operators import tagging
from postlens.plans import posts as P
from tests.test_text import STOP


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_stats_plan_is_jvm_only_with_one_hash_exchange(spark, sf001):
    plan = _physical(P.pair_stats(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("hashpartitioning") == 1


def test_tagging_plan_has_no_exchange(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    plan = _physical(tagging.tag_posts(posts, [(1, "black friday"), (2, "flash sale")]))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("text")
    one = C.top_collocations(posts.coalesce(1), STOP).collect()
    many = C.top_collocations(posts.repartition(13), STOP).collect()
    assert one == many


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "id long, text string")
    assert C.top_collocations(empty, STOP).count() == 0
    nulls = spark.createDataFrame([(1, None), (2, None)], "id long, text string")
    assert C.top_collocations(nulls, STOP).count() == 0
    fixed = spark.createDataFrame([(1, "alpha beta"), (2, "alpha beta")], "id long, text string")
    assert C.top_collocations(fixed, STOP).count() == 0
    assert tagging.tag_posts(fixed, [], keep=("id",)).count() == 0
    assert tagging.review_highlights(tagging.tag_posts(fixed, [], keep=("id",)), []).count() == 0


def test_rows_as_json_keeps_order_and_nulls(spark):
    import json

    from postlens.sources.store import TableStore, rows_as_json
    from postlens.session import new_work_dir

    rows = [("black friday", "black friday sale "), (None, "x"), ("a b", None), ("a b", None)]
    df = spark.createDataFrame(rows, "phrases string, text string")
    store = TableStore(new_work_dir(spark, "store_test"))
    store.write(df, "review")
    store.write(df, "review")
    values = [r["value"] for r in rows_as_json(store.read(spark, "review")).collect()]
    assert sorted(values, key=str) == sorted(
        [json.dumps({"phrases": p, "text": t}, separators=(",", ":")) for p, t in rows], key=str
    )
    assert all(list(json.loads(v)) == ["phrases", "text"] for v in values)
