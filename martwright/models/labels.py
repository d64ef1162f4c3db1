"""Category prediction for unlabelled products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    min_by,
    regexp_extract_all,
    size,
    struct,
    when,
)

from martwright.functions.sampling import hash_to_uniform
from martwright.model import SHOP
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import top_n_per_group
from martwright.storage.scratch import materialize, materialize_counted

DEFAULT_CATEGORY = SHOP.tables["dim_products"].default_of("category")
TEST_FRACTION = 0.2
SMOOTHING = 0.05


def suggest_categories(products: DataFrame, seed: int = 1) -> DataFrame:
    """Predict a category for every product using naive Bayes on its name, brand, department and price.

    The model is a table of term counts joined to the products, so the vocabulary size is not limited.
    A fifth of the labelled products is held out as the 'test' split, so accuracy can be measured from the result.
    """
    split = (
        when(col("category") == DEFAULT_CATEGORY, "unlabelled")
        .when(hash_to_uniform("product_id", seed) < TEST_FRACTION, "test")
        .otherwise("train")
    )
    valid_products = products.dropna(subset="product_id")
    features = materialize(
        valid_products.select(
            "product_id",
            "category",
            split.alias("data_split"),
            _extract_terms().alias("terms"),
        )
    )
    training = features.where(col("data_split") == "train").withColumnRenamed(
        "category", "guess"
    )
    class_aggs = [count("*").alias("products"), F.sum(size("terms")).alias("total")]
    class_stats = materialize(training.groupBy("guess").agg(*class_aggs))
    term_counts = materialize(
        training.select("guess", explode("terms").alias("term"))
        .groupBy("term", "guess")
        .count()
    )
    predictions = top_n_per_group(
        _score_categories(features, term_counts, class_stats),
        ["product_id"],
        [desc("score"), asc("guess")],
        1,
    )
    majority_class = class_stats.agg(
        min_by("guess", struct(-col("products"), "guess"))
    ).scalar()
    suggestion = coalesce("guess", majority_class).alias("suggested_category")
    return features.join(predictions, "product_id", "left").select(
        "product_id", "category", "data_split", suggestion
    )


def _score_categories(
    features: DataFrame, term_counts: DataFrame, class_stats: DataFrame
) -> DataFrame:
    """Score each category that shares a term with a product by log probability, ignoring out-of-vocabulary terms."""
    vocabulary, vocabulary_size = materialize_counted(
        term_counts.select("term").distinct()
    )
    terms = features.select("product_id", explode("terms").alias("term"))
    lengths = (
        lookup_join(terms, vocabulary, "term", "inner")
        .groupBy("product_id")
        .agg(count("*").alias("length"))
    )
    gain = F.sum(log1p(col("count") / SMOOTHING)).alias("gain")
    gains = (
        lookup_join(terms, term_counts, "term", "inner")
        .groupBy("product_id", "guess")
        .agg(gain)
    )
    unseen_log_prob = log(SMOOTHING / (col("total") + SMOOTHING * vocabulary_size))
    score = F.round(log("products") + col("length") * unseen_log_prob + col("gain"), 9)
    candidates = lookup_join(gains, class_stats, "guess").join(lengths, "product_id")
    return candidates.select("product_id", "guess", score.alias("score"))


def _extract_terms() -> Column:
    """Extract name tokens and one term per other attribute. Drop brand tokens from the name to avoid double counting."""

    def tokenize(column_name: str) -> Column:
        return regexp_extract_all(lower(column_name), lit(r"(\p{L}+)"))

    attributes = {
        "brand": lower("brand"),
        "for": lower("department"),
        "price": floor(2 * log2("retail_price")),
    }
    attribute_terms = [
        concat_ws(":", lit(prefix), value.cast("string"))
        for prefix, value in attributes.items()
    ]
    return concat(
        array_except(tokenize("product_name"), tokenize("brand")),
        array(*attribute_terms),
    )
