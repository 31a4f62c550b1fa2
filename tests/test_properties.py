"""Property tests: the index-value rule against a plain-Python statement of the same rule."""

from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast.functions import parse_index_value


def parsed(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "r string").select(parse_index_value("r").alias("v")).collect()
    return [r["v"] for r in rows]


def test_index_values_by_example(spark):
    known = {"102.662.016": 102.662, "10.266.201": 102.66, "975.710.547": 97.5, "95.974.568": 95.974, "27308": 27.8, "12": None, "s/d": None}
    assert parsed(spark, known) == list(known.values())


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(100, 199), st.integers(0, 999_999)), min_size=1, max_size=30))
def test_indices_above_100_keep_their_whole_part_and_three_decimals(spark, numbers):
    texts = [f"{whole}.{rest // 1000:03d}.{rest % 1000:03d}" for whole, rest in numbers]
    for value, (whole, rest) in zip(parsed(spark, texts), numbers):
        assert abs(value - (whole + rest // 1000 / 1000)) < 1e-9


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=11), st.floats(min_value=-1e3, max_value=1e3, allow_nan=False))
def test_features_never_look_ahead(spark, t, bump):
    import datetime as dt

    from monthcast.operators import features
    from monthcast.sources.columns import FEATURE_COLUMNS, MATRIX_FEATURES, PRICE

    months = [dt.date(2000, m, 1) for m in range(1, 13)]
    schema = "series_id long, month date, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + f", {PRICE} double"

    def frame(delta):
        rows = []
        for i, m in enumerate(months):
            vals = [float(i * (j + 1) % 7) for j in range(len(FEATURE_COLUMNS))]
            price = float(100 + i * 3 % 5) + (delta if i == t else 0.0)
            rows.append((1, m, *vals, price))
        return spark.createDataFrame(rows, schema)

    def feats(df):
        out = features.training_matrix(df).where(f"month <= date'{months[t]}'").orderBy("month").collect()
        return [[r[c] for c in MATRIX_FEATURES] for r in out]

    assert feats(frame(0.0)) == feats(frame(bump))
