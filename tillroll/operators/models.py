"""Learned models over the shop tables with Spark ML: review sentiment, repeat-purchase
propensity and a per-category revenue forecast. Training and scoring run as Spark jobs;
features are built with DataFrame aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators.analytics import category_monthly_revenue
from tillroll.operators.common import distinct_orders

SENTIMENTS = ("negative", "neutral", "positive")


def sentiment_label(rating: str = "rating") -> F.Column:
    r = F.col(rating)
    return F.when(r.between(1, 2), "negative").when(r == 3, "neutral").when(r.between(4, 5), "positive")


def sentiment_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Words and word pairs of the text, hashed and IDF-weighted, into a multinomial logistic
    regression; rows are weighted inversely to their label's frequency."""
    tokens = RegexTokenizer(inputCol="review_text", outputCol="words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    joined = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    labels = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=60,
                            regParam=0.001, family="multinomial")
    return Pipeline(stages=[tokens, pairs, joined, tf, idf, labels, lr])


def _usable_reviews(reviews: DataFrame) -> DataFrame:
    usable = reviews.where(F.col("review_text").isNotNull() & F.col("rating").between(1, 5))
    return usable.select("review_id", "review_text", sentiment_label().alias("sentiment"))


def train_sentiment(reviews: DataFrame, test_fold: int = 0, folds: int = 5) -> PipelineModel:
    """Fits the sentiment pipeline on usable reviews whose id is not in the held-out fold."""
    train = _usable_reviews(reviews).where(F.pmod(F.col("review_id"), F.lit(folds)) != test_fold)
    counts = train.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = train.count()
    weighted = train.join(F.broadcast(counts), "sentiment").withColumn(
        "weight", F.lit(float(total)) / (F.col("n") * F.lit(float(len(SENTIMENTS)))))
    return sentiment_pipeline().fit(weighted)


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """(review_id, predicted_sentiment) for reviews with text."""
    scored = model.transform(reviews.where(F.col("review_text").isNotNull())
                             .select("review_id", "review_text", F.lit("positive").alias("sentiment")))
    indexer = model.stages[-2]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=indexer.labels)
    return to_label.transform(scored).select("review_id", "predicted_sentiment")


def review_sentiment_classifier(reviews: DataFrame, model_path: str, folds: int = 5) -> DataFrame:
    """Trains on all usable reviews outside the held-out fold (id divisible by ``folds``), saves the
    model to ``model_path`` for scoring new reviews, and predicts the held-out usable reviews. Without
    reviews to learn from there is no model and no prediction."""
    if _usable_reviews(reviews).where(F.pmod(F.col("review_id"), F.lit(folds)) != 0).isEmpty():
        return reviews.sparkSession.createDataFrame([], "review_id long, predicted_sentiment string")
    model = train_sentiment(reviews, 0, folds)
    model.write().overwrite().save(model_path)
    test = _usable_reviews(reviews).where(F.pmod(F.col("review_id"), F.lit(folds)) == 0)
    return predict_sentiment(PipelineModel.load(model_path), test.drop("sentiment"))


def _customer_features(orders: DataFrame, items: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer, from completed orders dated on or before ``as_of``: recency, frequency,
    spend, mean order value, lines per order and days active."""
    done = distinct_orders(orders, "customer_id", "order_date", "total_amount", completed_only=True).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
        & (F.col("order_date") <= F.lit(as_of)))
    lines = items.select("order_item_id", "order_id").dropDuplicates(["order_item_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"))
    per_order = done.join(lines, "order_id", "left")
    return per_order.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).cast("double").alias("recency_days"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("monetary"),
        F.coalesce(F.avg(F.col("total_amount").cast("double")), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.avg("n_lines"), F.lit(0.0)).alias("lines_per_order"),
        F.datediff(F.max("order_date"), F.min("order_date")).cast("double").alias("active_days"))


FEATURES = ("recency_days", "frequency", "monetary", "avg_order_value", "lines_per_order", "active_days")


def repeat_purchase_propensity(customers: DataFrame, orders: DataFrame, items: DataFrame, model_path: str,
                               horizon_days: int = 90) -> DataFrame:
    """Chance of another completed order within ``horizon_days`` after the data ends, per customer.

    The model learns from history: features as of ``horizon_days`` before the last completed
    order, labelled by whether the customer ordered in the window that followed. It then
    scores every customer's full history. Logistic regression on log-scaled features; the
    fitted pipeline is saved to ``model_path`` and scoring uses the saved copy. Without orders older
    than ``horizon_days`` there is nothing to learn from, and the result is empty."""
    dates = orders.where(F.col("status") == F.lit(S.COMPLETED)).agg(F.min("order_date"), F.max("order_date"))
    first, last = dates.first()
    if last is None or first > last - dt.timedelta(days=horizon_days):
        return orders.sparkSession.createDataFrame([], "customer_id long, recency_days long, frequency long, repeat_probability double")
    cutoff = last - dt.timedelta(days=horizon_days)
    train_features = _customer_features(orders, items, cutoff)
    later = (distinct_orders(orders, "customer_id", "order_date", completed_only=True)
             .where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(last)))
             .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    train = (train_features.join(later, "customer_id", "left")
             .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))
    logs = SQLTransformer(statement="SELECT *, " + ", ".join(f"ln(1 + greatest({c}, 0)) AS log_{c}" for c in FEATURES)
                          + " FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    Pipeline(stages=[logs, assemble, lr]).fit(train).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    current = _customer_features(orders, items, last)
    known = customers.select("customer_id").distinct()
    scored = model.transform(current.join(known, "customer_id", "left_semi"))
    return scored.select("customer_id", F.col("recency_days").cast("long").alias("recency_days"),
                         F.col("frequency").cast("long").alias("frequency"),
                         vector_to_array("probability")[1].alias("repeat_probability"))


def category_revenue_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, quiet_days: int = 3) -> DataFrame:
    """Completed revenue per category in the month after the last full one, from a least-squares trend over all full
    months since the category's first sale, plus the trend per month. Months without sales count as 0.

    The last month is full if at most ``quiet_days`` follow its last order; otherwise it has only begun and is left out.
    A category with one month of history repeats it. Forecasts are never negative."""
    last = orders.agg(F.max("order_date")).first()[0]
    if last is not None and (last + dt.timedelta(days=quiet_days + 1)).month == last.month:
        last = last.replace(day=1) - dt.timedelta(days=1)
    if last is None:
        return orders.sparkSession.createDataFrame(
            [], "category string, forecast_month string, forecast_revenue decimal(18,2), history_months bigint, trend_per_month double")
    month = F.to_date(F.concat("month", F.lit("-01")))
    monthly = category_monthly_revenue(orders, items, products).select(
        "category", F.col("revenue").cast("double").alias("y"),
        (F.year(month) * 12 + F.month(month) - (last.year * 12 + last.month)).alias("t")).where("t <= 0")
    # Months are numbered up to 0, the last full one, so the sums over all of them need no rows for the empty ones.
    fit = monthly.groupBy("category").agg(
        (1 - F.min("t")).cast("long").alias("n"), F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    n = F.col("n")
    mean_t, mean_y = (1 - n) / 2, F.col("sy") / n
    slope = F.when(n > 1, (F.col("sty") - mean_t * F.col("sy")) / (n * (n * n - 1) / 12)).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope)
    value = F.greatest(mean_y + F.col("slope") * (1 - mean_t), F.lit(0.0))
    following = last.replace(day=1) + dt.timedelta(days=31)
    return fit.select("category", F.lit(f"{following:%Y-%m}").alias("forecast_month"),
                      F.round(value, 2).cast(S.MONEY).alias("forecast_revenue"),
                      n.alias("history_months"), F.col("slope").alias("trend_per_month"))
