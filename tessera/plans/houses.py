"""House sales: validation, derived features, least-squares and gradient-descent fits.

The sale files arrive with every value as text. Validation decides which
values are plain decimal numbers and keeps the sales whose needed columns
all parse; exact repeated rows count once, while one house sold on several
dates stays several sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import DECIMAL, decimal_or_null
from tessera.models import regression as reg
from tessera.session import cut_lineage
from tessera.sources.delimited import Parsed
from tessera.sources.tables import read_table

NUMERIC_COLUMNS = ["price", "sqft_living", "sqft_living15", "bedrooms", "bathrooms", "lat", "long"]
KEY_COLUMNS = ["id", "date", "data_set"]
CAST_VIEW = "house_sales_cast"

M1_FEATURES = ["sqft_living"]
M2_FEATURES = ["sqft_living", "sqft_living15"]

_DEC = DECIMAL


def _parses_sql(c: str) -> str:
    return f"regexp_full_match(trim({c}), '{_DEC}')"


# Valid sales with their seven numeric columns (DuckDB dialect).
HOUSE_SALES_VALIDATION_SQL = f"""
SELECT id, date, data_set, {", ".join(f"CAST(trim({c}) AS DOUBLE) AS {c}" for c in NUMERIC_COLUMNS)}
FROM (SELECT DISTINCT * FROM house_sales) s
WHERE {" AND ".join(_parses_sql(c) for c in NUMERIC_COLUMNS)}
"""

# Derived features of each valid sale.
HOUSE_DERIVED_FEATURES_SQL = f"""
SELECT id, date, data_set, bedrooms * bedrooms AS bedrooms_squared,
       bedrooms * bathrooms AS bed_bath_rooms, lat + long AS lat_plus_long,
       CASE WHEN sqft_living > 0 THEN ln(sqft_living) END AS log_sqft_living
FROM ({HOUSE_SALES_VALIDATION_SQL}) v
"""

# Means of the derived features per data set.
HOUSE_FEATURE_MEANS_SQL = f"""
SELECT data_set, CAST(count(*) AS BIGINT) AS n, avg(bedrooms_squared) AS avg_bedrooms_squared,
       avg(bed_bath_rooms) AS avg_bed_bath_rooms, avg(lat_plus_long) AS avg_lat_plus_long,
       avg(log_sqft_living) AS avg_log_sqft_living
FROM ({HOUSE_DERIVED_FEATURES_SQL}) d GROUP BY data_set
"""


def _numeric_sales_sql(columns: list[str], where: str = "TRUE") -> str:
    return f"""
SELECT id, date, data_set, {", ".join(f"CAST(trim({c}) AS DOUBLE) AS {c}" for c in columns)}
FROM (SELECT DISTINCT * FROM house_sales) s
WHERE {" AND ".join(_parses_sql(c) for c in columns)} AND {where}
"""


# Closed-form fit of price on living area over all sales.
SIMPLE_HOUSE_REGRESSION_SQL = f"""
WITH m AS (
  SELECT count(*) AS n, avg(sqft_living) AS ex, avg(price) AS ey,
         avg(sqft_living * price) AS exy, avg(sqft_living * sqft_living) AS exx
  FROM ({_numeric_sales_sql(["price", "sqft_living"])}) s
), f AS (
  SELECT n, (exy - ex * ey) / (exx - ex * ex) AS slope, ex, ey FROM m
)
SELECT CAST(n AS BIGINT) AS n, slope, ey - slope * ex AS intercept,
       ey - slope * ex + slope * 2650 AS price_at_2650,
       CASE WHEN slope <> 0 THEN (800000 - (ey - slope * ex)) / slope END AS sqft_for_800000
FROM f
"""

# The fitted line applied to every valid sale.
HOUSE_LINE_PREDICTIONS_SQL = f"""
WITH s AS ({_numeric_sales_sql(["price", "sqft_living"])}),
m AS (SELECT avg(sqft_living) AS ex, avg(price) AS ey, avg(sqft_living * price) AS exy,
             avg(sqft_living * sqft_living) AS exx FROM s),
f AS (SELECT (exy - ex * ey) / (exx - ex * ex) AS slope, ex, ey FROM m),
g AS (SELECT slope, ey - slope * ex AS intercept FROM f)
SELECT id, date, sqft_living, price, intercept + slope * sqft_living AS predicted_price,
       CASE WHEN slope <> 0 THEN (price - intercept) / slope END AS implied_sqft
FROM s, g
"""

_TRAIN_M = _numeric_sales_sql(["price", "sqft_living", "sqft_living15"], "data_set = 'train'")

# Least-squares coefficients of both models from covariances.
MULTIPLE_HOUSE_REGRESSION_SQL = f"""
WITH t AS ({_TRAIN_M}),
c AS (
  SELECT avg(price) AS my, avg(sqft_living) AS m1, avg(sqft_living15) AS m2,
         var_pop(sqft_living) AS s11, var_pop(sqft_living15) AS s22,
         covar_pop(sqft_living, sqft_living15) AS s12,
         covar_pop(sqft_living, price) AS s1y, covar_pop(sqft_living15, price) AS s2y
  FROM t
), k AS (
  SELECT *, s1y / s11 AS a1, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM c
)
SELECT 'm1' AS model, 'intercept' AS term, my - a1 * m1 AS coefficient FROM k
UNION ALL SELECT 'm1', 'sqft_living', a1 FROM k
UNION ALL SELECT 'm2', 'intercept', my - b1 * m1 - b2 * m2 FROM k
UNION ALL SELECT 'm2', 'sqft_living', b1 FROM k
UNION ALL SELECT 'm2', 'sqft_living15', b2 FROM k
"""

# Test-set predictions of both models.
MULTIPLE_HOUSE_PREDICTIONS_SQL = f"""
WITH k AS (
  SELECT max(coefficient) FILTER (WHERE model = 'm1' AND term = 'intercept') AS a0,
         max(coefficient) FILTER (WHERE model = 'm1' AND term = 'sqft_living') AS a1,
         max(coefficient) FILTER (WHERE model = 'm2' AND term = 'intercept') AS b0,
         max(coefficient) FILTER (WHERE model = 'm2' AND term = 'sqft_living') AS b1,
         max(coefficient) FILTER (WHERE model = 'm2' AND term = 'sqft_living15') AS b2
  FROM ({MULTIPLE_HOUSE_REGRESSION_SQL}) r
), s AS ({_numeric_sales_sql(["price", "sqft_living", "sqft_living15"], "data_set = 'test'")})
SELECT id, date, 'm1' AS model, price, a0 + a1 * sqft_living AS prediction FROM s, k
UNION ALL
SELECT id, date, 'm2', price, b0 + b1 * sqft_living + b2 * sqft_living15 FROM s, k
"""

# Labelled examples with the two area features.
HOUSE_LABELLED_VECTORS_SQL = f"""
SELECT id, date, data_set, price AS label, [sqft_living, sqft_living15] AS features
FROM ({_numeric_sales_sql(["price", "sqft_living", "sqft_living15"])}) s
"""

_TRAIN_1 = _numeric_sales_sql(["price", "sqft_living"], "data_set = 'train'")

# Scores with weights (1, 2) on (1, sqft_living) for training sales.
HOUSE_WEIGHTED_SCORING_SQL = f"""
SELECT id, date, price, 1.0 + 2.0 * sqft_living AS prediction,
       1.0 + 2.0 * sqft_living - price AS error
FROM ({_TRAIN_1}) t
"""

# RSS derivative per design column for weights (1, 2).
HOUSE_RSS_DERIVATIVE_SQL = f"""
WITH e AS (SELECT sqft_living, 1.0 + 2.0 * sqft_living - price AS err FROM ({_TRAIN_1}) t)
SELECT 0 AS position, 'constant' AS feature, 2 * sum(err) AS derivative FROM e
UNION ALL SELECT 1, 'sqft_living', 2 * sum(sqft_living * err) FROM e
"""

# Gradient descent on (1, sqft_living) from (-47000, 1), via the Gram matrix.
HOUSE_GRADIENT_DESCENT_MULTI_SQL = f"""
WITH RECURSIVE g AS (
  SELECT CAST(count(*) AS DOUBLE) AS n, sum(sqft_living) AS sx,
         sum(sqft_living * sqft_living) AS sxx, sum(price) AS sy, sum(sqft_living * price) AS sxy
  FROM ({_TRAIN_1}) t
), it(k, w0, w1, mag) AS (
  SELECT 0, -47000.0::DOUBLE, 1.0::DOUBLE, NULL::DOUBLE
  UNION ALL
  SELECT k + 1,
         w0 - (1.0 / (2 * (n + sxx))) * 2 * (n * w0 + sx * w1 - sy),
         w1 - (1.0 / (2 * (n + sxx))) * 2 * (sx * w0 + sxx * w1 - sxy),
         sqrt(pow(2 * (n * w0 + sx * w1 - sy), 2) + pow(2 * (sx * w0 + sxx * w1 - sxy), 2))
  FROM it, g
  WHERE k < 1000 AND (mag IS NULL OR mag >= 2.5e7)
)
SELECT CAST(k AS INTEGER) AS iterations, w0, w1, mag AS last_magnitude
FROM it ORDER BY k DESC LIMIT 1
"""


# Rows read, distinct rows, kept and rejected sales.
HOUSE_VALIDATION_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM house_sales)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM house_sales) AS read,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE {" AND ".join(_parses_sql(c) for c in NUMERIC_COLUMNS)}) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE NOT ({" AND ".join(f"coalesce({_parses_sql(c)}, false)" for c in NUMERIC_COLUMNS)})) AS BIGINT)
         AS rejected
FROM d
"""


def _distinct_sales(sales: DataFrame) -> DataFrame:
    return sales.dropDuplicates()


def validate_sales(sales: DataFrame, required: list[str] = NUMERIC_COLUMNS,
                   keep: list[str] = NUMERIC_COLUMNS) -> Parsed:
    """Cast text columns to doubles; rows where a ``required`` column fails are rejected.

    Exact repeated rows count once. Rejects keep all their raw text.
    """
    distinct = _distinct_sales(sales)
    cols = list(dict.fromkeys(required + keep))
    typed = distinct.select("*", *[decimal_or_null(c).alias(f"_{c}") for c in cols])
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(f"_{c}").isNotNull()
    keys = [F.col(c).try_cast("bigint").alias(c) if c == "id" else F.col(c) for c in KEY_COLUMNS]  # text in CSV files
    rows = typed.where(ok).select(*keys, *[F.col(f"_{c}").alias(c) for c in keep])
    rejects = typed.where(~ok).select(*sales.columns)
    return Parsed(rows, rejects)


def validation_counts(sales: DataFrame) -> DataFrame:
    """One row: rows read, distinct rows, kept and rejected, in one pass after de-duplication."""
    distinct = _distinct_sales(sales)
    ok = F.lit(True)
    for c in NUMERIC_COLUMNS:
        ok = ok & decimal_or_null(c).isNotNull()
    read = sales.count()
    kept = distinct.agg(F.count(F.lit(1)).alias("distinct_rows"),
                        F.count_if(ok).alias("kept"), F.count_if(~ok).alias("rejected"))
    return kept.select(F.lit(read).cast("bigint").alias("read"), "*")


def house_validation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, distinct, kept and rejected by the sale validation."""
    return validation_counts(_sales(spark, base_dir))


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "house_sales")


def house_sales_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sales (exact repeats once) with the seven numeric columns as doubles."""
    return validate_sales(_sales(spark, base_dir)).rows


def derived_columns() -> dict[str, Column]:
    """The derived features by name."""
    return {
        "bedrooms_squared": F.col("bedrooms") * F.col("bedrooms"),
        "bed_bath_rooms": F.col("bedrooms") * F.col("bathrooms"),
        "lat_plus_long": F.col("lat") + F.col("long"),
        "log_sqft_living": F.when(F.col("sqft_living") > 0, F.ln("sqft_living")),
    }


def derived_features(valid: DataFrame) -> DataFrame:
    """Squared bedrooms, bedroom-bathroom product, lat + long and log living area."""
    return valid.select(*KEY_COLUMNS, *[c.alias(n) for n, c in derived_columns().items()])


def house_derived_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four derived features of each valid sale."""
    return derived_features(house_sales_validation(spark, base_dir))


def feature_means(derived: DataFrame) -> DataFrame:
    """Per data set: sale count and the four feature means (nulls ignored), one pass."""
    return derived.groupBy("data_set").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("bedrooms_squared").alias("avg_bedrooms_squared"),
        F.avg("bed_bath_rooms").alias("avg_bed_bath_rooms"),
        F.avg("lat_plus_long").alias("avg_lat_plus_long"),
        F.avg("log_sqft_living").alias("avg_log_sqft_living"),
    )


def house_feature_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Means of the derived features per data set."""
    return feature_means(house_derived_features(spark, base_dir))


def labelled_vectors(sales: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Label = price and a dense feature array, for sales whose price and features parse."""
    feats = features or M2_FEATURES
    valid = validate_sales(sales, ["price", *feats], ["price", *feats]).rows
    return valid.select(*KEY_COLUMNS, F.col("price").alias("label"),
                        F.array(*[F.col(f) for f in feats]).alias("features"))


def as_ml_vectors(labelled: DataFrame) -> DataFrame:
    """Turn the feature arrays into MLlib dense vectors, ready for an estimator."""
    from pyspark.ml.functions import array_to_vector

    return labelled.withColumn("features", array_to_vector("features"))


def house_labelled_vectors(spark: SparkSession, base_dir: str,
                           features: list[str] | None = None) -> DataFrame:
    """Price label and feature array for sales whose price and features parse."""
    return labelled_vectors(_sales(spark, base_dir), features)


def _price_area(sales: DataFrame, where=None) -> DataFrame:
    valid = validate_sales(sales, ["price", "sqft_living"], ["price", "sqft_living"]).rows
    return valid.where(where) if where is not None else valid


def simple_regression(spark: SparkSession, sales: DataFrame, view: str | None = CAST_VIEW) -> DataFrame:
    """Closed-form price-on-area fit, a price at 2,650 sq ft and the area for 800,000."""
    cast = _price_area(sales)
    if view:
        cast.createOrReplaceTempView(view)
    fit = reg.simple_fit(cast, "sqft_living", "price")
    return fit.select(
        "n", "slope", "intercept",
        reg.line_prediction(F.col("intercept"), F.col("slope"), F.lit(2650.0)).alias("price_at_2650"),
        reg.line_inverse(F.col("intercept"), F.col("slope"), F.lit(800000.0)).alias("sqft_for_800000"),
    )


def simple_house_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed-form price-on-area fit over all valid sales."""
    return simple_regression(spark, _sales(spark, base_dir))


def line_predictions(sales: DataFrame) -> DataFrame:
    """Every valid sale with the line's predicted price and the area its price implies.

    The fit is two numbers, gathered once and applied as literals.
    """
    cast = _price_area(sales)
    fit = reg.simple_fit(cast, "sqft_living", "price").first()
    a, b = F.lit(fit["intercept"]).cast("double"), F.lit(fit["slope"]).cast("double")
    return cast.select(
        "id", "date", "sqft_living", "price",
        reg.line_prediction(a, b, F.col("sqft_living")).alias("predicted_price"),
        reg.line_inverse(a, b, F.col("price")).alias("implied_sqft"),
    )


def house_line_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid sale with the fitted line's price and implied area."""
    return line_predictions(_sales(spark, base_dir))


def _model_sales(sales: DataFrame) -> DataFrame:
    cols = ["price", *M2_FEATURES]
    return validate_sales(sales, cols, cols).rows


def fit_house_models(sales: DataFrame) -> dict:
    """Least-squares models m1 (living area) and m2 (living area and neighbours' area)."""
    train = _model_sales(sales).where(F.col("data_set") == "train")
    return {"m1": (reg.least_squares(train, M1_FEATURES, "price"), M1_FEATURES),
            "m2": (reg.least_squares(train, M2_FEATURES, "price"), M2_FEATURES)}


def coefficients(spark: SparkSession, models: dict) -> DataFrame:
    """Intercept and coefficients of fitted models as (model, term, coefficient) rows."""
    rows = []
    for name, (model, feats) in models.items():
        rows.append((name, "intercept", float(model.intercept)))
        rows.extend((name, f, float(c)) for f, c in zip(feats, model.coefficients.toArray()))
    return spark.createDataFrame(rows, "model string, term string, coefficient double")


def multiple_house_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the one- and two-feature least-squares models."""
    return coefficients(spark, fit_house_models(_sales(spark, base_dir)))


def model_predictions(sales: DataFrame, models: dict) -> DataFrame:
    """Each test sale scored by every model: id, date, model, price, prediction."""
    test = _model_sales(sales).where(F.col("data_set") == "test")
    parts = [
        reg.least_squares_predict(model, test, feats)
        .select("id", "date", F.lit(name).alias("model"), "price", "prediction")
        for name, (model, feats) in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multiple_house_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-sale predictions of both least-squares models."""
    sales = _sales(spark, base_dir)
    return model_predictions(sales, fit_house_models(sales))


COMPARED_FEATURES = {"m1": M1_FEATURES, "m2": M2_FEATURES,
                     "m3": [*M2_FEATURES, "bedrooms_squared", "bed_bath_rooms", "lat_plus_long", "log_sqft_living"]}


def compare_models(sales: DataFrame) -> tuple[dict, DataFrame]:
    """Fitted models with ever more features, and their errors per data set: (model, data_set, sales, rmse, r2).

    All are fitted on the same training sales; without any there is no model and no row.
    """
    valid = validate_sales(sales).rows
    derived = [c.alias(n) for n, c in derived_columns().items()]
    rows = cut_lineage(valid.select("data_set", "price", *M2_FEATURES, *derived).where(F.col("log_sqft_living").isNotNull()))
    train = rows.where(F.col("data_set") == "train")
    schema = "model string, data_set string, sales bigint, rmse double, r2 double"
    if train.isEmpty():
        return {}, sales.sparkSession.createDataFrame([], schema)
    models = {name: (reg.least_squares(train, feats, "price"), feats) for name, feats in COMPARED_FEATURES.items()}
    scored = rows
    for name, (model, feats) in models.items():
        scored = reg.least_squares_predict(model, scored, feats, name)
    squares = F.var_pop("price") * F.count(F.lit(1))
    errors = scored.groupBy("data_set").agg(F.count(F.lit(1)).alias("sales"), F.when(F.min("price") < F.max("price"), squares).alias("spread"), *[
        F.sum((F.col(m) - F.col("price")) ** 2).alias(m) for m in models])
    listed = errors.unpivot(["data_set", "sales", "spread"], list(models), "model", "sse")
    return models, listed.select("model", "data_set", "sales", F.sqrt(F.col("sse") / F.col("sales")).alias("rmse"),
                                 (1 - F.col("sse") / F.col("spread")).alias("r2"))


def house_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test errors of price models with one, two and six features."""
    return compare_models(_sales(spark, base_dir))[1]


def _training_design(sales: DataFrame, features: list[str]) -> DataFrame:
    cols = ["price", *features]
    return validate_sales(sales, cols, cols).rows.where(F.col("data_set") == "train")


def weighted_scoring(sales: DataFrame, features: list[str] | None = None,
                     weights: list[float] | None = None) -> DataFrame:
    """Training sales scored with given weights on (1, features...): prediction and error."""
    feats = features or M1_FEATURES
    w = weights or [1.0, 2.0]
    rows = _training_design(sales, feats)
    pred = reg.design_prediction(w, feats)
    return rows.select("id", "date", "price", pred.alias("prediction"),
                       (pred - F.col("price")).alias("error"))


def house_weighted_scoring(spark: SparkSession, base_dir: str, features: list[str] | None = None,
                           weights: list[float] | None = None) -> DataFrame:
    """Training sales scored with given weights, with their errors."""
    return weighted_scoring(_sales(spark, base_dir), features, weights)


def rss_derivative(sales: DataFrame, features: list[str] | None = None,
                   weights: list[float] | None = None) -> DataFrame:
    """2·Σ design_value·error per design column, all columns in one aggregation."""
    feats = features or M1_FEATURES
    w = weights or [1.0, 2.0]
    rows = _training_design(sales, feats)
    err = reg.design_prediction(w, feats) - F.col("price")
    sums = rows.agg(
        (2 * F.sum(err)).alias("d0"),
        *[(2 * F.sum(F.col(f) * err)).alias(f"d{i + 1}") for i, f in enumerate(feats)],
    )
    names = ["constant", *feats]
    stacked = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("feature"),
                 F.coalesce(F.col(f"d{i}"), F.lit(0.0)).alias("derivative"))
        for i, n in enumerate(names)
    ])
    return sums.select(F.inline(stacked))


def house_rss_derivative(spark: SparkSession, base_dir: str, features: list[str] | None = None,
                         weights: list[float] | None = None) -> DataFrame:
    """RSS derivative per design column for given weights."""
    return rss_derivative(_sales(spark, base_dir), features, weights)


def gradient_descent_multi(spark: SparkSession, sales: DataFrame,
                           initial: tuple[float, float] = (-47000.0, 1.0),
                           tolerance: float = 2.5e7, max_iterations: int = 1000) -> DataFrame:
    """Full-batch descent on RSS for price on (1, sqft_living); step 1 / (2·Σ(1 + x²))."""
    rows = _training_design(sales, M1_FEATURES)
    xtx, xty, _ = reg.gram(rows, M1_FEATURES, "price")
    step = 1.0 / (2.0 * (xtx[0][0] + xtx[1][1]))
    res = reg.rss_gradient_descent(xtx, xty, list(initial), step, tolerance, max_iterations)
    return spark.createDataFrame(
        [(res.iterations, res.weights[0], res.weights[1], res.last_magnitude)],
        "iterations int, w0 double, w1 double, last_magnitude double")


def house_gradient_descent_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-batch descent of price on (1, living area) until the gradient is small."""
    return gradient_descent_multi(spark, _sales(spark, base_dir))
