"""Regressions over census tracts."""

from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.operators.spatial_join import PolygonIndex
from parcelreach.settings import (
    ADULT_TOTAL,
    POVERTY_BANDS,
    POVERTY_TOTAL,
    WORKING_AGE_TOTAL,
)
from parcelreach.workspace import materialize_with_metrics, create_local_df


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"if({denominator} > 0 AND abs({numerator}) < double('inf'), ({numerator}) / {denominator}, NULL)"


# Neighbourhood demographic features. Each is null unless its inputs are non-null and its denominator is positive.
PROFILE_FEATURES = {
    "latinx": _safe_ratio_sql("demog_pop_18_to_64_latinx", WORKING_AGE_TOTAL),
    "black": _safe_ratio_sql("demog_pop_18_to_64_black", WORKING_AGE_TOTAL),
    "poverty": _safe_ratio_sql(
        "povertylevel_50percent + povertylevel_125percent", POVERTY_TOTAL
    ),
    "degree": _safe_ratio_sql("attainm_bach_to_higher_all", ADULT_TOTAL),
}

_INCOME_PREDICTORS = (
    *PROFILE_FEATURES.values(),
    _safe_ratio_sql(POVERTY_BANDS[-1], POVERTY_TOTAL),
    _safe_ratio_sql(" + ".join(POVERTY_BANDS[-3:]), POVERTY_TOTAL),
    _safe_ratio_sql(" + ".join(POVERTY_BANDS[:5]), POVERTY_TOTAL),
    "pct_uninsured",
    "pct_no_vehicle",
)
_DWELLING_PREDICTORS = {
    "intercept": "1",
    "houses": "count_if(startswith(use_code, 'A'))",
    "apartments": "sum(if(startswith(use_code, 'B'), greatest(units, 1BD), 0))",
    "mobile_homes": "count_if(NOT use_code RLIKE '^[AB]')",
}


def predict_income(census: DataFrame) -> DataFrame:
    """Return each tract's ``role``, ``median_income`` and the ``predicted_income`` from its other census features.

    The model is a ridge regression of log income. Tracts whose code ends in 0 or 5 are held out. Missing predictors
    are imputed with the training mean, and predictions are clipped to the range of the training incomes.
    """
    role_sql = "if(median_income IS NULL, 'missing', if(right(tract, 1) IN ('0', '5'), 'test', 'train'))"
    predictors = {f"share_{i}": sql for i, sql in enumerate(_INCOME_PREDICTORS)}
    train_income_sql = "if(role = 'train', median_income, NULL)"
    tracts, metrics = materialize_with_metrics(
        census.selectExpr(
            "tract",
            f"{role_sql} AS role",
            "median_income",
            *(f"{v} AS {k}" for k, v in predictors.items()),
        ),
        low=f"min({train_income_sql})",
        high=f"max({train_income_sql})",
        **{
            name: f"coalesce(avg(if(role = 'train', {name}, NULL)), 0D)"
            for name in predictors
        },
    )
    predicted = F.lit(metrics["low"]).cast("double")
    if metrics["low"] != metrics["high"]:
        imputed_sql = ", ".join(
            f"least(greatest(coalesce({name}, {metrics[name]!r}D), 0D), 1D)"
            for name in predictors
        )
        tracts = tracts.withColumn(
            "features", array_to_vector(F.expr(f"array({imputed_sql})"))
        )
        train_df = tracts.filter("role = 'train'").selectExpr(
            "features", "ln(greatest(median_income, 1D)) AS label"
        )
        tracts = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(train_df)
            .transform(tracts)
        )
        predicted = F.least(
            F.greatest(F.exp("prediction"), predicted), F.lit(metrics["high"])
        )
    return tracts.select(
        "tract", "role", "median_income", predicted.alias("predicted_income")
    )


def compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the test-set mean absolute error of the model and of a training-median baseline."""
    median = (
        predictions.filter("role = 'train'")
        .selectExpr("percentile_approx(median_income, 0.5)")
        .scalar()
    )
    return (
        predictions.filter("role = 'test'")
        .withColumn("baseline", median)
        .selectExpr(
            "count(*) AS test_rows",
            "avg(abs(predicted_income - median_income)) AS model_error",
            "avg(abs(baseline - median_income)) AS baseline_error",
        )
    )


def fit_people_per_dwelling(parcels: DataFrame, census: DataFrame) -> DataFrame:
    """Fit a least-squares regression of tract working-age population on house, apartment and mobile home counts.

    A single aggregation builds the normal equations. The matrix holds exact integers, so a singular system is detected
    reliably, in which case the coefficients are null.
    """
    terms = list(_DWELLING_PREDICTORS)
    tracts = parcels.groupBy("tract").agg(
        *(
            F.expr(f"cast({v} AS decimal(38)) AS {k}")
            for k, v in _DWELLING_PREDICTORS.items()
        )
    )
    train_df = tracts.join(
        census.selectExpr("tract", f"{WORKING_AGE_TOTAL} AS people").dropna(), "tract"
    )
    agg_exprs = (
        f"array({', '.join(_sum_of_products_sql(row, column) for row in terms)})"
        for column in [*terms, "people"]
    )
    count, *sums = train_df.selectExpr("count(*)", *agg_exprs).first()
    *gram_matrix, moments = (
        [Fraction(value or 0) for value in column] for column in sums
    )
    det = _determinant(gram_matrix)
    rows = [
        (
            term,
            (
                float(
                    _determinant([*gram_matrix[:i], moments, *gram_matrix[i + 1 :]])
                    / det
                )
                if det
                else None
            ),
            count,
        )
        for i, term in enumerate(terms)
    ]
    return create_local_df(
        parcels.sparkSession,
        rows,
        "term string, coefficient double, observations bigint",
    )


def fit_access_model(
    residents: DataFrame,
    index: PolygonIndex,
    census: DataFrame,
    l2_penalty: float = 0.0005,
) -> DataFrame:
    """Fit a logistic regression predicting whether a resident can reach a campus from tract ``PROFILE_FEATURES``.

    Minimises the mean loss per person plus ``l2_penalty`` times the squared coefficients. Residents of a tract share
    their predictors, so the model is fitted on two weighted rows per tract. Returns no rows unless both classes occur.
    """
    inhabited = residents.filter("people > 0").select(
        "shape_id", "x", "y", "tract", "people"
    )
    outcomes = (
        index.summarize(inhabited, label="double(count(campuses) > 0)")
        .groupBy("tract", "label")
        .sum("people")
    )
    profiles = census.selectExpr(
        "tract", *(f"{sql} AS {name}" for name, sql in PROFILE_FEATURES.items())
    ).dropna()
    train_df, metrics = materialize_with_metrics(
        outcomes.toDF("tract", "label", "people").join(profiles, "tract"),
        labels="collect_set(label)",
    )
    terms = []
    if len(metrics["labels"]) == 2:
        regression = LogisticRegression(
            weightCol="people",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-12,
            maxIter=500,
        )
        model = regression.fit(
            train_df.withColumn("features", array_to_vector(F.array(*PROFILE_FEATURES)))
        )
        terms = [
            ("intercept", model.intercept),
            *zip(PROFILE_FEATURES, model.coefficients.toArray().tolist()),
        ]
    return create_local_df(
        residents.sparkSession, terms, "term string, coefficient double"
    )


def _sum_of_products_sql(a: str, b: str) -> str:
    """Build SQL for ``sum(a * b)`` as a string. The sum is exact unless extreme unit counts overflow a decimal."""
    approx_sum = f"sum(double({a}) * {b})"
    return f"if({approx_sum} < 1e37, string(try_sum(try_multiply({a}, {b}))), string({approx_sum}))"


def _determinant(matrix: list[list[Fraction]]) -> Fraction:
    if not matrix:
        return Fraction(1)
    minors = (
        [[*row[:i], *row[i + 1 :]] for row in matrix[1:]] for i in range(len(matrix))
    )
    return sum(
        (-1) ** i * matrix[0][i] * _determinant(minor) for i, minor in enumerate(minors)
    )
