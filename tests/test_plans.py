"""Physical plan checks: cleaning, windows and scoring stay in the JVM and partition by series."""

from conftest import data_dir
from monthcast import jobs
from monthcast.operators import features, model

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_windows_run_without_python(spark):
    ctx = jobs.Context(spark, data_dir("sf0.001"))
    from monthcast.operators import clean

    for df in (clean.prepare_features(ctx.fs, ctx.contract), clean.prepare_target(ctx.fs), features.training_matrix(ctx.initial_joined)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_windows_partition_by_series(spark):
    ctx = jobs.Context(spark, data_dir("sf0.001"))
    plan = plan_of(features.training_matrix(ctx.initial_joined))
    assert "Window" in plan
    assert "SinglePartition" not in plan
    assert "hashpartitioning(series_id" in plan


def test_scoring_is_a_native_expression(spark):
    ctx = jobs.Context(spark, data_dir("sf0.001"))
    models = ctx.models()
    plan = plan_of(model.score(models, ctx.matrix))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark):
    ctx = jobs.Context(spark, data_dir("sf0.001"))
    from monthcast.operators import clean

    plan = plan_of(clean.prepare_target(ctx.fs))
    assert "ReadSchema: struct<series_id:bigint,file_name:string,line_no:int,Anio:string,Mes:string,Precio_leche:string>" in plan
    assert "header" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_unreadable_cells_are_found_before_anything_is_shuffled(spark):
    from monthcast.operators import quality

    ctx = jobs.Context(spark, data_dir("sf0.001"))
    plan = plan_of(quality.parse_rejects(ctx.fs, ctx.contract))
    # A plan lists each step above those that feed it.
    assert plan.index("Exchange") < plan.index("Generate")
