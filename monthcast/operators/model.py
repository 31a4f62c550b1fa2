"""Model stages as DataFrame operators: split, standardise, score features, select,
expand, fit ridge, cross-validate, tune, train and apply.

Per-series fitting runs in ``groupBy(series).applyInPandas``: a group is one
series after cleaning (at most one row per calendar month), so its size is
bounded by the month span whatever the data volume.  Applying a fitted model is
pure Spark: the model table is joined on the series key and the prediction is a
native higher-order-function expression, so scoring needs no Python at all.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.operators import kernels
from monthcast.operators.features import assemble_features
from monthcast.sources.columns import MATRIX_FEATURES

KEYS = ("series_id",)
SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 3
MIN_MODEL_ROWS = 10
MIN_MI_ROWS = 4
DEFAULT_SETTING = (7, 1, 0.1)  # k, degree, alpha

# The tuning grid: selected feature counts, polynomial degrees and ridge penalties.
GRID_K = (3, 4, 5, 6, 7, 10)
GRID_DEGREE = (1, 2, 3, 5, 7)
GRID_ALPHA = (1.0, 0.5, 0.2, 0.1, 0.05, 0.02, 0.01)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("degree", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("n_train", T.IntegerType()),
        T.StructField("n_test", T.IntegerType()),
        T.StructField("test_rmse", T.DoubleType()),
        T.StructField("test_r2", T.DoubleType()),
        T.StructField("all_rmse", T.DoubleType()),
        T.StructField("all_r2", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("scales", T.ArrayType(T.DoubleType())),
        T.StructField("exponents", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
    ]
)
MODEL_COLUMNS = [f.name for f in MODEL_SCHEMA.fields]
METRIC_COLUMNS = ["series_id", "k", "degree", "alpha", "n_train", "n_test", "test_rmse", "test_r2", "all_rmse", "all_r2", "features"]


# ---------------------------------------------------------------- split


def split_hash(seed: int, keys=KEYS) -> Column:
    """A pseudo-random order of a series' months from the seed, the series and the month only."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("month"))


def holdout_split(matrix: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION, keys=KEYS) -> DataFrame:
    """Mark ``ceil(test_fraction * n)`` rows of each series as test rows and give the
    rest contiguous folds 1-3 (sizes differ by at most one, lower folds never smaller)."""
    w = Window.partitionBy(*keys).orderBy(split_hash(seed, keys), "month")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rn = F.row_number().over(w)
    out = matrix.withColumn("_n", n).withColumn("_rn", rn)
    n_test = F.ceil(F.col("_n") * F.lit(test_fraction)).cast("int")
    return _assign_folds(out, n_test).drop("_n", "_rn")


def _assign_folds(df: DataFrame, n_test: Column) -> DataFrame:
    m = F.col("_n") - n_test
    r = F.col("_rn") - n_test - 1
    q = F.floor(m / N_FOLDS)
    rem = m - q * N_FOLDS
    end1 = q + F.when(rem > 0, 1).otherwise(0)
    end2 = end1 + q + F.when(rem > 1, 1).otherwise(0)
    fold = F.when(r < 0, F.lit(None)).when(r < end1, 1).when(r < end2, 2).otherwise(3).cast("int")
    return df.withColumn("is_test", F.col("_rn") <= n_test).withColumn("fold", fold)


# ---------------------------------------------------------------- standardise


def standardize(matrix: DataFrame, keys=KEYS, features=MATRIX_FEATURES) -> DataFrame:
    """(x - mean) / population std per series and feature (0 for a constant one), long form."""
    w = Window.partitionBy(*keys)
    cols = []
    for c in features:
        sd = F.stddev_pop(c).over(w)
        constant = F.max(c).over(w) == F.min(c).over(w)
        cols.append(F.when(constant, F.lit(0.0)).otherwise((F.col(c) - F.avg(c).over(w)) / sd).alias(c))
    wide = matrix.select(*keys, "month", *cols)
    return wide.unpivot([*keys, "month"], list(features), "feature", "value")


# ---------------------------------------------------------------- grouped helpers


def _xy(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    pdf = pdf.sort_values("month", kind="stable")
    return pdf[list(MATRIX_FEATURES)].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float)


def _matrix_cols(df: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    return df.select(*KEYS, "month", "label", *MATRIX_FEATURES, *extra)


# ---------------------------------------------------------------- mutual information


def mutual_information(matrix: DataFrame, min_rows: int = MIN_MI_ROWS) -> DataFrame:
    """Nearest-neighbour mutual information of every feature with the label, per series."""

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return pd.DataFrame({"series_id": [], "feature": [], "position": [], "score": []})
        x, y = _xy(pdf)
        s = kernels.mutual_information(x, y)
        return pd.DataFrame(
            {
                "series_id": pdf["series_id"].iloc[0],
                "feature": list(MATRIX_FEATURES),
                "position": np.arange(1, len(MATRIX_FEATURES) + 1, dtype="int32"),
                "score": s,
            }
        )

    schema = "series_id bigint, feature string, position int, score double"
    return _matrix_cols(matrix).groupBy(*KEYS).applyInPandas(score, schema)


def select_top_features(scores: DataFrame, k: int = 7, keys=KEYS) -> DataFrame:
    """The k best-scoring features per series (scores rounded to 9 decimals; ties go to the
    larger position); rank 1 is the best."""
    w = Window.partitionBy(*keys).orderBy(F.round("score", 9).desc(), F.col("position").desc())
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*keys, "feature", "position", "score", "rank")


# ---------------------------------------------------------------- polynomial terms


def polynomial_features(matrix: DataFrame, features: tuple[str, ...], degree: int = 2, keys=KEYS) -> DataFrame:
    """Every product of the named features with total degree 1..degree, one row per term,
    identified by its exponent vector."""
    exps = kernels.exponent_table(len(features), degree)
    terms = []
    for e in exps:
        value = F.lit(1.0)
        for c, p in zip(features, e):
            if p:
                value = value * F.pow(F.col(c), F.lit(float(p)))
        terms.append(F.struct(F.array(*[F.lit(int(p)) for p in e]).alias("exponents"), value.alias("value")))
    return matrix.select(*keys, "month", F.explode(F.array(*terms)).alias("t")).select(*keys, "month", "t.exponents", "t.value")


# ---------------------------------------------------------------- ridge


def ridge_fit(matrix: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Per series, ridge regression of the label on all 141 standardised features."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = _xy(pdf)
        mean, scale = kernels.standardize_stats(x)
        w, b = kernels.ridge((x - mean) / scale, y, alpha)
        return pd.DataFrame(
            {"series_id": pdf["series_id"].iloc[0], "term": ["(intercept)", *MATRIX_FEATURES], "coefficient": [b, *w]}
        )

    return _matrix_cols(matrix).groupBy(*KEYS).applyInPandas(fit, "series_id bigint, term string, coefficient double")


# ---------------------------------------------------------------- cross-validation and tuning


def cross_validate(split: DataFrame, k: int = 7, degree: int = 1, alpha: float = 0.1) -> DataFrame:
    """R² of one setting on each fold, every stage refitted on the other two folds."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[~pdf["is_test"]].sort_values("month", kind="stable")
        x, y = _xy(pdf)
        folds = pdf["fold"].to_numpy()
        rows = []
        for f in range(1, N_FOLDS + 1):
            fit, ev = folds != f, folds == f
            if not ev.any() or not fit.any():
                continue
            model = kernels.fit_pipeline(x[fit], y[fit], k, degree, alpha)
            rows.append((pdf["series_id"].iloc[0], f, int(fit.sum()), int(ev.sum()), kernels.r2_score(y[ev], kernels.predict(model, x[ev]))))
        return pd.DataFrame(rows, columns=["series_id", "fold", "n_fit", "n_scored", "r2"])

    schema = "series_id bigint, fold int, n_fit int, n_scored int, r2 double"
    return _matrix_cols(split, ["is_test", "fold"]).groupBy(*KEYS).applyInPandas(run, schema)


def grid_search(split: DataFrame, ks=GRID_K, degrees=GRID_DEGREE, alphas=GRID_ALPHA, min_rows: int = MIN_MODEL_ROWS) -> DataFrame:
    """Per series, the (k, degree, alpha) with the best mean three-fold R² on its training rows."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cols = ["series_id", "k", "degree", "alpha", "mean_r2"]
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=cols)
        pdf = pdf[~pdf["is_test"]].sort_values("month", kind="stable")
        x, y = _xy(pdf)
        scores = kernels.grid_scores(x, y, pdf["fold"].to_numpy(), tuple(ks), tuple(degrees), tuple(alphas))
        ai, di, ki = kernels.best_setting(scores)
        return pd.DataFrame([(pdf["series_id"].iloc[0], ks[ki], degrees[di], alphas[ai], float(scores[ai, di, ki]))], columns=cols)

    schema = "series_id bigint, k int, degree int, alpha double, mean_r2 double"
    return _matrix_cols(split, ["is_test", "fold"]).groupBy(*KEYS).applyInPandas(run, schema)


# ---------------------------------------------------------------- training


def train_models(split: DataFrame, settings: DataFrame | None = None, min_rows: int = MIN_MODEL_ROWS) -> DataFrame:
    """Fit one scale-select-expand-ridge model per series on its non-test rows.

    ``settings`` holds (series_id, k, degree, alpha); series without a setting use
    k 7, degree 1, alpha 0.1.  Returns the model table with hold-out and all-row metrics.
    """
    k0, d0, a0 = DEFAULT_SETTING
    df = _matrix_cols(split, ["is_test"])
    if settings is not None:
        df = df.join(settings.select(*KEYS, "k", "degree", "alpha"), list(KEYS), "left")
    else:
        df = df.withColumn("k", F.lit(None).cast("int")).withColumn("degree", F.lit(None).cast("int")).withColumn(
            "alpha", F.lit(None).cast("double")
        )
    df = (
        df.withColumn("k", F.coalesce("k", F.lit(k0)))
        .withColumn("degree", F.coalesce("degree", F.lit(d0)))
        .withColumn("alpha", F.coalesce("alpha", F.lit(a0)))
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=MODEL_COLUMNS)
        pdf = pdf.sort_values("month", kind="stable")
        x, y = _xy(pdf)
        test = pdf["is_test"].to_numpy(dtype=bool)
        k, degree, alpha = int(pdf["k"].iloc[0]), int(pdf["degree"].iloc[0]), float(pdf["alpha"].iloc[0])
        model = kernels.fit_pipeline(x[~test], y[~test], k, degree, alpha)
        p_all = kernels.predict(model, x)
        kept = model["kept"]
        row = {
            "series_id": int(pdf["series_id"].iloc[0]),
            "k": k,
            "degree": degree,
            "alpha": alpha,
            "n_train": int((~test).sum()),
            "n_test": int(test.sum()),
            "test_rmse": kernels.rmse(y[test], p_all[test]),
            "test_r2": kernels.r2_score(y[test], p_all[test]),
            "all_rmse": kernels.rmse(y, p_all),
            "all_r2": kernels.r2_score(y, p_all),
            "features": [MATRIX_FEATURES[i] for i in kept],
            "positions": [int(i) + 1 for i in kept],
            "means": model["means"].tolist(),
            "scales": model["scales"].tolist(),
            "exponents": model["exponents"].tolist(),
            "coefficients": model["coefficients"].tolist(),
            "intercept": float(model["intercept"]),
        }
        return pd.DataFrame([row], columns=MODEL_COLUMNS)

    return df.groupBy(*KEYS).applyInPandas(fit, MODEL_SCHEMA)


def backtest(matrix: DataFrame, setting: tuple[int, int, float] = DEFAULT_SETTING, min_rows: int = MIN_MODEL_ROWS) -> DataFrame:
    """Each month predicted by a model fitted only on the months before it.

    Rows with fewer than ``min_rows`` earlier ones in their series aren't predicted.
    ``naive`` is the previous month's price.
    """
    previous = list(MATRIX_FEATURES).index("Precio_leche_mes_anterior")
    columns = ["series_id", "month", "n_train", "actual", "naive", "predicted"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month", kind="stable")
        x, y = _xy(pdf)
        rows = []
        for i in range(min_rows, len(pdf)):
            fitted = kernels.fit_pipeline(x[:i], y[:i], *setting)
            rows.append((pdf["series_id"].iloc[0], pdf["month"].iloc[i], i, y[i], x[i, previous], float(kernels.predict(fitted, x[i : i + 1])[0])))
        return pd.DataFrame(rows, columns=columns)

    schema = "series_id bigint, month date, n_train int, actual double, naive double, predicted double"
    return _matrix_cols(matrix, []).groupBy(*KEYS).applyInPandas(run, schema)


# ---------------------------------------------------------------- scoring


def prediction(features: Column | str = "features") -> Column:
    """intercept + sum(coefficient * prod(z ^ exponent)) with z the kept features
    standardised by the saved means and scales (all model columns on the row)."""
    feats = F.col(features) if isinstance(features, str) else features
    z = F.transform(
        "positions",
        lambda p, i: (F.element_at(feats, p) - F.element_at("means", i + 1)) / F.element_at("scales", i + 1),
    )

    def term(e: Column) -> Column:
        return F.aggregate(F.zip_with(e, z, lambda ei, zi: F.pow(zi, ei)), F.lit(1.0), lambda acc, v: acc * v)

    total = F.aggregate(F.zip_with("exponents", "coefficients", lambda e, c: c * term(e)), F.lit(0.0), lambda acc, v: acc + v)
    return F.col("intercept") + total


def score(models: DataFrame, matrix: DataFrame, keys=KEYS) -> DataFrame:
    """Apply each series' model to its matrix rows (series without a model give no rows)."""
    packed = matrix if "features" in matrix.columns else assemble_features(matrix, keys)
    label = ["label"] if "label" in packed.columns else []
    m = models.select(*keys, "positions", "means", "scales", "exponents", "coefficients", "intercept")
    joined = packed.join(m, list(keys), "inner")
    return joined.select(*keys, "month", *label, prediction().alias("predicted"))


def error_by_series(scored: DataFrame, keys=KEYS) -> DataFrame:
    """Row count, RMSE and R² of predictions against the label per series."""
    resid = F.col("label") - F.col("predicted")
    sse = F.sum(resid * resid)
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(resid * resid)).alias("rmse"),
        sse.alias("_sse"),
        F.var_pop("label").alias("_var"),
    )
    r2 = (
        F.when(F.col("n_rows") < 2, F.lit(None))
        .when(F.col("_var") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
        .otherwise(1 - (F.col("_sse") / F.col("n_rows")) / F.col("_var"))
    )
    return agg.select(*keys, F.col("n_rows").cast("bigint"), "rmse", r2.cast("double").alias("r2"))
