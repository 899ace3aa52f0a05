"""Predict a product's category from the words in its name using naive Bayes.

The model is a distributed table of counts, so it scales with the catalogue and need not fit on one machine.
This also allows exact leave-one-out prediction: a product's own word counts are subtracted before scoring,
so a prediction that contradicts the known category is independent evidence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import all_not_null
from tallyhouse.functions.text import distinct_words
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.top import first_n_per_group
from tallyhouse.workspace import materialize

_SMOOTHING = 0.1


def build_catalogue(items: DataFrame) -> DataFrame:
    """Return each named product's most frequent line item name and category. Ties go to the smallest value."""
    value_counts = (
        items.select(
            "product_id",
            F.posexplode(F.array("product_name", "category")).alias("field", "value"),
        )
        .where(all_not_null("product_id", "value"))
        .groupBy("product_id", "field", "value")
        .count()
    )
    modes = [
        F.min(F.when(F.col("field") == position, F.struct(-F.col("count"), "value")))[
            "value"
        ].alias(name)
        for position, name in enumerate(("product_name", "known_category"))
    ]
    return (
        value_counts.groupBy("product_id")
        .agg(*modes)
        .where(all_not_null("product_name"))
    )


def _fallback_category(category_stats: DataFrame) -> Column:
    """Return the most common category, excluding the product itself, for names that match no training words."""
    top_two = category_stats.orderBy(F.desc("products"), "category").take(2)
    if not top_two:
        return F.lit(None).cast("string")
    runner_up, runner_up_count = (
        (top_two[1].category, top_two[1].products) if len(top_two) == 2 else (None, 1)
    )
    use_runner_up = (F.col("known_category") == top_two[0].category) & F.lit(
        top_two[0].products <= runner_up_count
    )
    return F.when(use_runner_up, runner_up).otherwise(top_two[0].category)


def predict_categories(items: DataFrame) -> DataFrame:
    """Return the catalogue with a leave-one-out ``predicted_category`` for each product."""
    products = materialize(
        build_catalogue(items).withColumn("words", distinct_words("product_name")),
        "catalogue",
    )
    training_df = products.where(all_not_null("known_category")).withColumnRenamed(
        "known_category", "category"
    )
    category_stats = training_df.groupBy("category").agg(
        F.count("*").alias("products"), F.sum(F.size("words")).alias("uses")
    )
    category_words = training_df.select("category", F.explode("words").alias("word"))
    word_counts = materialize(
        category_words.groupBy("category", "word").count(), "word-counts"
    )
    vocab_size = word_counts.select("word").distinct().count()

    self_count = F.col("category").eqNullSafe(F.col("known_category")).cast("int")
    product_words = products.select(
        "product_id",
        "known_category",
        F.size("words").alias("length"),
        F.explode("words").alias("word"),
    )
    candidates = (
        skew_join(product_words, word_counts, ["word"])
        .where(F.col("count") > self_count)
        .groupBy("product_id", "known_category", "length", "category")
        .agg(
            F.sum(F.log1p((F.col("count") - self_count) / _SMOOTHING)).alias("evidence")
        )
    )
    smoothed_word_total = (
        F.col("uses") - self_count * F.col("length") + _SMOOTHING * vocab_size
    )
    score = (
        F.log(F.col("products") - self_count)
        + F.col("evidence")
        - F.col("length") * F.log(smoothed_word_total)
    )
    predictions = first_n_per_group(
        skew_join(candidates, category_stats, ["category"]),
        ["product_id"],
        [F.round(score, 9).desc(), "category"],
    )
    return products.join(
        predictions.select("product_id", "category"), "product_id", "left"
    ).select(
        "product_id",
        "product_name",
        "known_category",
        F.coalesce("category", _fallback_category(category_stats)).alias(
            "predicted_category"
        ),
    )
