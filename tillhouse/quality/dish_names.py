"""Fuzzy matching of dish name variants that the case-sensitive dimension treats as distinct."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.inputs import read_typed_lines
from tillhouse.model.lines import classify_lines
from tillhouse.operators.components import connected_components
from tillhouse.operators.layout import (
    allow_skew_split,
    prevent_filter_pushdown,
    ensure_parallelism,
)
from tillhouse.sources.tables import SHEET_ROW_KEY
from tillhouse.storage.scratch import materialize


def normalise_name(name_col: str) -> Column:
    """Normalise a name to Unicode NFC, lowercase it, and collapse and trim whitespace."""

    @F.pandas_udf("string")
    def normalise_unicode(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(
        F.regexp_replace(F.lower(normalise_unicode(name_col)), r"[\s\xA0]+", " ")
    )


def one_edit_links(normalised_names: DataFrame) -> DataFrame:
    """Return edges (``form_id``, ``linked_id``) that connect exactly the names linked by chains of single edits.

    Each name generates one deletion variant per code point. A variant that matches another name indicates a
    deletion. Names that share a variant at the same position differ by one substitution, so linking each to
    the group's minimum ID gives the same connected components as linking every pair.
    """
    deletion_variants = materialize(
        ensure_parallelism(normalised_names.where("form <> ''"), "form_id")
        .withColumn("place", F.explode(F.expr("sequence(1, length(form))")))
        .select(
            "form_id",
            "place",
            _form_id(F.expr("overlay(form, '', place, 1)")).alias("remainder_id"),
        )
    )
    deletions = deletion_variants.join(
        normalised_names.selectExpr("form_id AS remainder_id"),
        "remainder_id",
        "left_semi",
    )
    representatives = (
        deletion_variants.groupBy("remainder_id", "place")
        .agg(F.min("form_id").alias("linked_id"), F.count("*").alias("forms"))
        .where("forms > 1")
    )
    substitutions = deletion_variants.join(representatives, ["remainder_id", "place"])
    return substitutions.select("form_id", "linked_id").union(
        deletions.select("form_id", "remainder_id")
    )


def _form_id(text: Column) -> Column:
    """Hash text to 128 bits so that each deletion variant is shuffled as 16 bytes instead of a full string."""
    return F.unhex(F.md5(text))


def cluster_names(name_counts: DataFrame) -> DataFrame:
    """Cluster (``dish_name``, ``line_count``) rows and add each cluster's size and canonical (most frequent) name."""
    normalised_names = name_counts.withColumn("form", normalise_name("dish_name"))
    hashed_names = materialize(
        normalised_names.withColumn("form_id", _form_id(F.col("form")))
    )
    edges = one_edit_links(hashed_names.select("form_id", "form").distinct())
    components = connected_components(edges, "form_id", "linked_id")
    clustered = hashed_names.join(
        components, F.expr("form_id = node"), "left"
    ).selectExpr("dish_name", "line_count", "coalesce(component, form_id) AS cluster")
    clusters = clustered.groupBy("cluster").agg(
        F.expr("min(struct(-line_count, dish_name)).dish_name AS canonical_name"),
        F.count("*").alias("cluster_size"),
    )
    return clustered.join(allow_skew_split(clusters), "cluster").drop("cluster")


def dish_line_counts(lines: DataFrame) -> DataFrame:
    """Count distinct lines of type 'dish' by dish name and category, excluding empty names."""
    counts = lines.groupBy("dish_name", "category_name").agg(
        F.count_distinct(*SHEET_ROW_KEY).alias("line_count")
    )
    dishes = classify_lines(prevent_filter_pushdown(counts)).where(
        "line_item_type = 'dish' AND dish_name <> ''"
    )
    return dishes.select(*counts.columns)


def dish_name_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group dish names that differ only in case, whitespace, Unicode form or single typos under one canonical name."""
    counts = dish_line_counts(read_typed_lines(spark, source_dir))
    return cluster_names(
        counts.groupBy("dish_name").agg(F.sum("line_count").alias("line_count"))
    )
