"""Column-level data profiling for extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.cleaning import (
    clean_text,
    classify_date_format,
    parse_date,
    strip_cr,
)
from retailflow.operators.joins import union_all
from retailflow.plans.quality.constraints import check_each_extract
from retailflow.schema import Delivery, Domain, Extract
from retailflow.session import create_single_row_df


def profile_columns(delivery: Delivery) -> DataFrame:
    """Profile each column's nulls, blanks, padding, trailing CRs, cardinality and maximum length.

    Values are pre-aggregated so that the string checks run once per distinct value.
    """

    def unpivot_extract(raw_df: DataFrame, extract: Extract) -> DataFrame:
        # Add a zero-weight row so the columns of an empty extract still appear in the profile.
        weighted = raw_df.withColumn("weight", F.lit(1)).unionByName(
            create_single_row_df(raw_df.sparkSession, weight=0),
            allowMissingColumns=True,
        )
        return weighted.unpivot("weight", extract.names, "column_name", "value")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    value, text = F.col("value"), F.col("text")
    value_counts = (
        check_each_extract(delivery, unpivot_extract)
        .groupBy("source_table", "column_name", strip_cr(value).alias("text"))
        .agg(
            F.sum("weight").alias("weight"),
            count_where(value.endswith("\r")).alias("with_cr"),
        )
    )
    return value_counts.groupBy("source_table", "column_name").agg(
        F.sum("weight").alias("row_count"),
        count_where(text.isNull()).alias("null_count"),
        F.sum("with_cr").alias("cr_count"),
        count_where(text == "").alias("empty_count"),
        count_where((text != "") & (F.trim(text) == "")).alias("blank_count"),
        count_where((text != F.trim(text)) & (F.trim(text) != "")).alias(
            "padded_count"
        ),
        F.count_if(text != "").alias("distinct_count"),
        F.max(F.length(text)).alias("max_length"),
    )


def profile_date_formats(delivery: Delivery) -> DataFrame:
    """Return the value count, parsed count and date range for each date column and format."""
    text, parsed_date = F.col("text"), F.col("day")
    return (
        union_all(
            raw_df.unpivot([], date_cols, "column_name", "value")
            for extract, raw_df in delivery.items()
            if (date_cols := _get_date_fields(extract))
        )
        .groupBy("column_name", clean_text(F.col("value")).alias("text"))
        .agg(F.count("*").alias("weight"))
        .withColumn("day", parse_date(text))
        .groupBy("column_name", classify_date_format(text).alias("shape"))
        .agg(
            F.sum("weight").alias("value_count"),
            F.sum(F.when(parsed_date.isNotNull(), F.col("weight")).otherwise(0)).alias(
                "parsed_count"
            ),
            F.min(parsed_date).alias("earliest"),
            F.max(parsed_date).alias("latest"),
        )
    )


def _get_date_fields(extract: Extract) -> Sequence[str]:
    return [field.name for field in extract.fields if field.domain is Domain.DATE]
