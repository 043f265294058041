"""The two recommendation models, and helpers that union their tables into one DataFrame."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import StructType

from adrank.schemas import (
    ADS_FEED,
    CTR_LISTS_SCHEMA,
    PRODUCT_DAY_KEY,
    VIEW_LISTS_SCHEMA,
    VIEWS_FEED,
)


@dataclass(frozen=True)
class Model:
    """A ranking model, defined by its input feed, score column and output schema."""

    name: str
    feed: str
    score: str
    schema: StructType


TOP_CTR = Model("top_ctr", ADS_FEED, "ctr", CTR_LISTS_SCHEMA)
TOP_PRODUCT = Model("top_product", VIEWS_FEED, "count", VIEW_LISTS_SCHEMA)
MODELS = {model.name: model for model in (TOP_CTR, TOP_PRODUCT)}

# Maps each model name to a DataFrame in that model's schema.
ModelFrames = Mapping[str, DataFrame]


def model_named(name: str) -> Model:
    """Look up a model by name, raising ``ValueError`` if it is unknown."""
    if name not in MODELS:
        raise ValueError(f"unknown model {name!r}; choose one of {', '.join(MODELS)}")
    return MODELS[name]


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "model"
) -> DataFrame:
    """Union the DataFrames, labelling each row with its source name. Missing columns are null."""
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def union_model_scores(model_dfs: ModelFrames) -> DataFrame:
    """The models' rows as (model, date, advertiser_id, product_id, score).

    NaN becomes null, because Spark would sort it above Infinity and it belongs last.
    """

    def select_scores(name: str) -> DataFrame:
        score = col(model_named(name).score).cast("double")
        return model_dfs[name].select(
            *PRODUCT_DAY_KEY, nanvl(score, lit(None)).alias("score")
        )

    return union_with_label({name: select_scores(name) for name in model_dfs})
