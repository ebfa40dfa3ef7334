"""Predict a dish's category from its name alone.

Each word and character trigram in a name votes for the categories it appears under in the training set. The
model is a table of vote weights, built by aggregation and applied with a join, so neither the vocabulary nor the
set of categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.inputs import read_typed_lines
from tillhouse.operators.layout import allow_skew_split
from tillhouse.quality.dish_names import dish_line_counts
from tillhouse.storage.scratch import materialize

# Names whose MD5 hash starts with one of these digits are held out to measure accuracy.
TEST_SPLIT_DIGITS = ("0", "1", "2")
# A token only votes for categories with at least this share of the names containing it, so for at most five.
INFORMATIVE_TOKEN_SHARE = 0.2


def _top_category(weight_col: str) -> Column:
    """Return the category with the highest ``weight_col`` in a group, breaking ties by ascending code point order."""
    return F.expr(
        f"(min(struct(-{weight_col}, category)) FILTER (WHERE category <> '')).category"
    )


def label_dish_names(line_counts: DataFrame) -> DataFrame:
    """Label each name from ``dish_line_counts`` with its most frequent category (uppercased) and its ``split``."""
    split = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(F.md5("dish_name").substr(1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    return (
        line_counts.groupBy("dish_name", F.upper("category_name").alias("category"))
        .agg(F.sum("line_count").alias("lines"))
        .groupBy("dish_name")
        .agg(_top_category("lines").alias("known_category"))
        .withColumn("split", split)
    )


def _with_tokens(names: DataFrame) -> DataFrame:
    """Explode each name into its distinct words and character trigrams. Trigrams let misspelt words still match."""
    words = r"regexp_extract_all(lower(dish_name), r'[\p{L}\p{M}]+', 0)"
    trigrams = "transform(sequence(1, length(word)), start -> substr(concat('<', word, '>'), start, 3))"
    word_to_tokens = f"word -> array_append({trigrams}, word)"
    tokens = f"array_distinct(flatten(transform({words}, {word_to_tokens})))"
    return names.withColumn("token", F.explode(F.expr(tokens)))


def predict_categories(labelled_names: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to the output of ``label_dish_names``, training on the 'train' split only.

    A vote's weight is the cubed share of a token's names that belong to the category, so discriminative tokens
    dominate common ones. Weights are integers, which makes their sums independent of aggregation order. Names
    with no votes fall back to the most frequent category.
    """
    tokens = _with_tokens(labelled_names).withColumnRenamed(
        "known_category", "category"
    )
    token_counts = tokens.filter("split = 'train'").groupBy("token", "category").count()
    vote = F.expr(
        "struct(category, CAST(1e9 * pow(count / (names + 1), 3) AS bigint) AS vote)"
    )
    token_votes = (
        token_counts.join(
            allow_skew_split(
                token_counts.groupBy("token").agg(F.sum("count").alias("names"))
            ),
            "token",
        )
        .filter(F.col("count") >= INFORMATIVE_TOKEN_SHARE * F.col("names"))
        .groupBy("token")
        .agg(F.collect_list(vote).alias("ballot"))
    )
    top_categories = (
        tokens.join(materialize(token_votes), "token")
        .select("dish_name", F.inline("ballot"))
        .groupBy("dish_name", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("dish_name")
        .agg(_top_category("votes").alias("predicted_category"))
    )
    class_counts = (
        labelled_names.filter("split = 'train'")
        .groupBy(F.col("known_category").alias("category"))
        .count()
    )
    majority_class = F.lit(class_counts.agg(_top_category("count")).first()[0])
    predictions = labelled_names.join(top_categories, "dish_name", "left")
    return predictions.withColumn(
        "predicted_category", F.coalesce("predicted_category", majority_class)
    )


def predict_dish_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a classifier on dish names to suggest categories for uncategorised dishes."""
    return predict_categories(
        materialize(
            label_dish_names(dish_line_counts(read_typed_lines(spark, source_dir)))
        )
    )
