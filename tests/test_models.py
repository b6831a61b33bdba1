"""The learned fills, judged on held-out rows with known answers."""

from starloom.plans import models, registry, rental


def test_fuel_model_beats_most_frequent_fuel(spark, data_root):
    staged = registry.materialized_staging(spark, f"{data_root}/sf0.1")
    accuracy, baseline = models.fuel_holdout_accuracy(staged)
    assert accuracy > baseline + 0.02


def test_fuel_imputation_fills_every_missing_fuel(spark, small_tables):
    out = models.fuel_imputation(spark, small_tables)
    staged = registry.materialized_staging(spark, small_tables)
    missing = staged.where(~models.fuel_known(staged)).count()
    assert out.count() == missing
    assert out.where("predicted_fuel IS NULL OR predicted_fuel = ''").count() == 0


def test_fuel_model_trains_once_on_equal_vehicles(spark, monkeypatch):
    trained = []

    class Recorded(models.LogisticRegression):
        def fit(self, rows):
            trained.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(models, "LogisticRegression", Recorded)
    # Vehicles made up for the test: two kinds, one of them with a second fuel.
    rows = [("A", "A1", "car", 1000.0, "petrol")] * 60 + [("B", "B1", "car", 2000.0, "diesel")] * 40 + [("B", "B1", "car", 2000.0, "gas")] * 10
    staged = spark.createDataFrame(rows, "BRAND string, MODEL string, KIND string, CAPACITY double, FUEL string")
    found = models.predict_fuel(models.train_fuel_model(staged), staged.drop("FUEL").distinct())
    assert trained == [3]
    assert {r.BRAND: r.predicted_fuel for r in found.collect()} == {"A": "petrol", "B": "diesel"}


def test_price_model_learns_prices_that_follow_type_and_size(spark):
    # Listings made up for the test: an entire home costs 100 more, each guest 20.
    rows = [
        (i, "House", room, guests, 1, 1 + guests // 3, guests, 47.6, -122.3, 50.0 + 20 * guests + 100 * (room == "Entire home"))
        for i in range(600)
        for room, guests in [(("Entire home", "Private room")[i % 2], 1 + i * 7 % 8)]
    ]
    columns = ["id", *models.PRICE_CATEGORIES, "accommodates", "bathrooms", "bedrooms", "beds", "latitude", "longitude", "price"]
    model_rmse, mean_rmse = models.price_holdout_error(spark.createDataFrame(rows, columns))
    assert model_rmse < mean_rmse / 2


def test_price_model_is_no_worse_than_the_mean(spark, data_root):
    listings = rental.clean_listings(rental.read_listings(spark, f"{data_root}/sf0.1"))
    model_rmse, mean_rmse = models.price_holdout_error(listings)
    assert model_rmse <= mean_rmse * 1.05
