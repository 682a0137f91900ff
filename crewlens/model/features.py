"""Encode DataFrame columns as numeric model features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, lit, octet_length

from crewlens.functions.bands import attrition_label
from crewlens.operators.integration import ANALYTICS_READY_COLUMNS
from crewlens.operators.joins import lookup_join
from crewlens.operators.ranking import with_preceding_totals
from crewlens.runtime import files
from crewlens.runtime.frames import create_literal_df
from crewlens.runtime.scratch import checkpoint_table
from crewlens.schemas import INT, STRING, build_schema

ATTRITION_FEATURES = tuple(
    name
    for name in ANALYTICS_READY_COLUMNS
    if name not in ("employee_id", "candidate_id", "hire_date", "attrition")
)

# The category assigned to null strings.
MISSING_TEXT = "nan"
# Spark ML trees do not accept nulls. A sentinel below all real values lets one split isolate them.
MISSING_NUMBER = -1e30
MAX_BROADCAST_BYTES = 8 << 20

_BYTES_PER_CODE = 32
_CODES_SCHEMA = build_schema(feature=STRING, value=STRING, code=INT)
_LAYOUT_SCHEMA = build_schema(position=INT, feature=STRING)


@dataclass(frozen=True)
class FeatureEncoder:
    """An ordered list of features, with an ordinal encoding for the categorical (string) ones.

    Codes follow code-point order and are treated as continuous values, so categorical columns may
    have any cardinality.
    """

    features: tuple[str, ...]
    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureEncoder:
        """Assign zero-based codes to each categorical feature's values, in one scan of `df`."""
        categorical_cols = _get_text_columns(df, features)
        categories_df = (
            df.select(
                *(_fill_missing_category(name).alias(name) for name in categorical_cols)
            )
            .unpivot([], categorical_cols, "feature", "value")
            .distinct()
        )
        codes_df = with_preceding_totals(
            categories_df, "value", {"code": lit(1)}, ["feature"]
        )
        return cls(tuple(features), checkpoint_table(codes_df.to(_CODES_SCHEMA)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoder:
        """Load an encoder written by `save`."""
        layout_rows = (
            spark.read.schema(_LAYOUT_SCHEMA)
            .parquet(files.child(folder, "features"))
            .collect()
        )
        codes_df = spark.read.schema(_CODES_SCHEMA).parquet(
            files.child(folder, "codes")
        )
        return cls(tuple(row.feature for row in sorted(layout_rows)), codes_df)

    def save(self, folder: str) -> None:
        """Write the feature order and the category codes into a new folder."""
        layout_df = create_literal_df(
            self.codes.sparkSession, enumerate(self.features), _LAYOUT_SCHEMA
        )
        layout_df.coalesce(1).write.parquet(files.child(folder, "features"))
        self.codes.write.parquet(files.child(folder, "codes"))

    def encode(self, df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Select `passthrough_cols` and the encoded features. Unseen categories become null."""
        encoded_df, feature_cols = self._with_codes(df)
        return encoded_df.select(
            *passthrough_cols, *(col.alias(name) for name, col in feature_cols.items())
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add `features`: the encoded values as an array of non-null doubles."""
        encoded_df, feature_cols = self._with_codes(df)
        imputed_cols = (
            coalesce(col.cast("double"), lit(MISSING_NUMBER))
            for col in feature_cols.values()
        )
        return encoded_df.select(*df.columns, array(*imputed_cols).alias("features"))

    def _with_codes(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        encoded_df = df
        feature_cols = {name: F.col(name) for name in self.features}
        for name in _get_text_columns(df, self.features):
            join_key = f"_{name}_value"
            code_col = f"_{name}_code"
            lookup_df = (
                self.codes.where(F.col("feature") == name)
                .drop("feature")
                .toDF(join_key, code_col)
            )
            encoded_df = encoded_df.withColumn(join_key, _fill_missing_category(name))
            if self._code_bytes.get(name, 0) <= MAX_BROADCAST_BYTES:
                encoded_df = encoded_df.join(broadcast(lookup_df), join_key, "left")
            else:
                encoded_df = lookup_join(
                    encoded_df,
                    lookup_df,
                    join_key,
                    keys_like=df.withColumn(join_key, _fill_missing_category(name)),
                )
            feature_cols[name] = F.col(code_col)
        return encoded_df, feature_cols

    @cached_property
    def _code_bytes(self) -> dict[str, int]:
        size_bytes = F.sum(octet_length("value") + _BYTES_PER_CODE)
        return dict(self.codes.groupBy("feature").agg(size_bytes).collect())


def encode_features(analytics_df: DataFrame) -> DataFrame:
    """Encode a materialized analytics-ready table as `employee_id`, a 0/1 label and 19 features."""
    encoder = FeatureEncoder.fit(analytics_df, ATTRITION_FEATURES)
    return encoder.encode(analytics_df, "employee_id", attrition_label())


def _get_text_columns(df: DataFrame, features: Sequence[str]) -> list[str]:
    return [name for name in features if df.schema[name].dataType == STRING]


def _fill_missing_category(col_name: str) -> Column:
    return coalesce(col_name, lit(MISSING_TEXT))
