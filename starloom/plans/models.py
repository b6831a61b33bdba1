"""Learned fills for the warehouses, trained and applied with Spark MLlib.

``fuel_imputation`` predicts the fuel of registrations whose fuel is missing
(NULL or empty after cleaning) from brand, model, kind and engine capacity;
``listing_price_model`` predicts a listing's nightly price from its type,
size and location.  Both train on every row with a known answer; training is
distributed (multinomial logistic regression with L-BFGS, gradient-boosted
trees), and categorical values unseen in training fall into a shared bucket.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    Imputer,
    IndexToString,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.registry import materialized_staging
from starloom.plans.rental import clean_listings, read_listings
from starloom.session import scratch_dir

SEED = 20160104

# Engine capacities are a small set of standard sizes, each tied to typical
# fuels, so capacity enters as a category as well as a number.
FUEL_CATEGORIES = ("BRAND", "MODEL", "KIND", "CAPACITY_CODE")
FUEL_NUMBERS = ("CAPACITY",)

PRICE_CATEGORIES = ("property_type", "room_type")
PRICE_NUMBERS = ("accommodates", "bathrooms", "bedrooms", "beds", "latitude", "longitude")


def _features(categories, numbers) -> list:
    """Index and one-hot encode categories (NULL and unseen values kept), impute numbers."""
    indexed = [f"_ix_{c}" for c in categories]
    encoded = [f"_oh_{c}" for c in categories]
    filled = [f"_fill_{c}" for c in numbers]
    return [
        StringIndexer(inputCols=list(categories), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=list(numbers), outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=encoded + filled, outputCol="features", handleInvalid="keep"),
    ]


def _numeric(df: DataFrame, numbers) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"_num_{c}") for c in numbers]).drop(
        *numbers
    ).select("*", *[F.col(f"_num_{c}").alias(c) for c in numbers]).drop(
        *[f"_num_{c}" for c in numbers]
    )


def fuel_known(staged: DataFrame) -> F.Column:
    return F.col("FUEL").isNotNull() & (F.col("FUEL") != "")


def _with_capacity_code(rows: DataFrame) -> DataFrame:
    return rows.withColumn("CAPACITY_CODE", F.col("CAPACITY").cast("string"))


def train_fuel_model(staged: DataFrame, max_iter: int = 60) -> PipelineModel:
    """Multinomial logistic regression from brand, model, kind and capacity to fuel.

    Vehicles that agree in all of these are one training row with their number as its weight.
    """
    labelled = _with_capacity_code(staged.where(fuel_known(staged)))
    label = StringIndexer(inputCol="FUEL", outputCol="label")
    prepared = Pipeline(stages=[label, *_features(FUEL_CATEGORIES, FUEL_NUMBERS)]).fit(labelled)
    held = scratch_dir(staged.sparkSession, "fuel-kinds")
    kinds = labelled.groupBy("FUEL", *FUEL_CATEGORIES, *FUEL_NUMBERS).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    kinds.write.parquet(held)
    kinds = staged.sparkSession.read.parquet(held)
    n, squares = kinds.agg(F.sum("weight"), F.sum(F.col("weight") ** 2)).first()
    # Weighted rows have a larger sample variance than single ones, by which the penalty is scaled.
    penalty = 0.01 * (n - squares / n) / (n - 1) if n and squares < n * n else 0.01
    classifier = LogisticRegression(
        maxIter=max_iter, regParam=penalty, elasticNetParam=0.0, family="multinomial", weightCol="weight"
    )
    fitted = classifier.fit(prepared.transform(kinds))
    to_fuel = IndexToString(inputCol="prediction", outputCol="predicted_fuel", labels=prepared.stages[0].labels)
    return PipelineModel(stages=[*prepared.stages[1:], fitted, to_fuel])


def predict_fuel(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(_with_capacity_code(rows))
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def fuel_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted fuel, with the model's confidence, for every registration missing its fuel."""
    staged = materialized_staging(spark, tables_dir)
    model = train_fuel_model(staged)
    missing = staged.where(~fuel_known(staged))
    return predict_fuel(model, missing).select(
        "src_file", "src_line", "BRAND", "MODEL", "KIND", "CAPACITY", "FUEL", "predicted_fuel", "confidence"
    )


def _hold_out(rows: DataFrame, key: F.Column, test_fraction: float) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows), with all rows of one ``key`` on the same side."""
    share = F.pmod(F.xxhash64(key, F.lit(SEED)), F.lit(1000))
    held = share < F.lit(int(1000 * test_fraction))
    return rows.where(~held), rows.where(held)


def fuel_holdout_accuracy(staged: DataFrame, test_fraction: float = 0.2) -> tuple[float, float]:
    """(model accuracy, most-frequent-fuel accuracy) on held-out vehicles with a known fuel."""
    labelled = staged.where(fuel_known(staged))
    train, test = _hold_out(labelled, F.coalesce("VIN", "N_REG_NEW"), test_fraction)
    model = train_fuel_model(train)
    scored = predict_fuel(model, test)
    accuracy = scored.agg(F.avg((F.col("predicted_fuel") == F.col("FUEL")).cast("double"))).first()[0]
    top = train.groupBy("FUEL").count().orderBy(F.desc("count"), "FUEL").first()["FUEL"]
    baseline = test.agg(F.avg((F.col("FUEL") == F.lit(top)).cast("double"))).first()[0]
    return accuracy, baseline


def train_price_model(listings: DataFrame, max_iter: int = 40) -> PipelineModel:
    """Gradient-boosted trees (squared loss) on price from type, size and location.

    Shallow trees, a small step and a minimum leaf size keep the model near
    the mean price where the attributes say little about it.
    """
    rows = _numeric(listings.where(F.col("price").isNotNull()), PRICE_NUMBERS)
    rows = rows.withColumn("label", F.col("price"))
    regressor = GBTRegressor(
        maxIter=max_iter, maxDepth=3, stepSize=0.05, minInstancesPerNode=20, subsamplingRate=0.8, seed=SEED
    )
    return Pipeline(stages=[*_features(PRICE_CATEGORIES, PRICE_NUMBERS), regressor]).fit(rows)


def predict_price(model: PipelineModel, listings: DataFrame) -> DataFrame:
    scored = model.transform(_numeric(listings, PRICE_NUMBERS))
    return scored.withColumn("predicted_price", F.col("prediction"))


def listing_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted nightly price for every staged listing, beside its known price if any."""
    listings = clean_listings(read_listings(spark, tables_dir))
    model = train_price_model(listings)
    return predict_price(model, listings).select(
        "id", "last_scraped", "property_type", "room_type", "price", "predicted_price"
    )


def price_holdout_error(listings: DataFrame, test_fraction: float = 0.25) -> tuple[float, float]:
    """(model RMSE, training-mean RMSE) on held-out listings with a known price."""
    priced = listings.where(F.col("price").isNotNull())
    train, test = _hold_out(priced, F.col("id"), test_fraction)
    scored = predict_price(train_price_model(train), test)
    mean = train.agg(F.avg("price")).first()[0]
    errors = scored.agg(
        F.sqrt(F.avg((F.col("predicted_price") - F.col("price")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("price")) ** 2)).alias("mean"),
    ).first()
    return errors["model"], errors["mean"]
