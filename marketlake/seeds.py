"""Static reference data: categories, platforms and the default asset mapping.

The values below are the fixed lists the dashboards and loads are built on; they are
small and bounded, so they travel as local relations and join by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import schemas

# Category key, name and description, keys 1-8.
CATEGORIES = [
    (1, "Layer 1", "Base blockchain protocols"),
    (2, "Layer 2", "Scaling and rollup solutions"),
    (3, "DeFi", "Decentralized finance protocols"),
    (4, "Stablecoin", "Price-stable assets"),
    (5, "Oracle", "Data feed and oracle protocols"),
    (6, "Exchange", "Centralized and decentralized exchange tokens"),
    (7, "Meme", "Community-driven meme tokens"),
    (8, "Other", "Uncategorized or cross-category"),
]

# Platform key, name and chain family, keys 1-9.
PLATFORMS = [
    (1, "Bitcoin", "Bitcoin"),
    (2, "Ethereum", "EVM"),
    (3, "Solana", "Solana"),
    (4, "BNB Chain", "EVM"),
    (5, "Avalanche", "EVM"),
    (6, "Cardano", "Cardano"),
    (7, "Polkadot", "Substrate"),
    (8, "Tron", "Tron"),
    (9, "Native", "Own chain"),
]

# Keys given to an asset id the mapping lacks: Other and Native.
DEFAULT_CATEGORY_KEY = 8
DEFAULT_PLATFORM_KEY = 9

# The dashboard's manual category order, first to last.
CATEGORY_MANUAL_ORDER = ["Other", "Layer 1", "Stablecoin", "Meme", "Exchange", "DeFi", "Oracle", "Layer 2"]


def dim_category(spark: SparkSession, table: DataFrame | None = None) -> DataFrame:
    """The category dimension: the caller's table unchanged, or the eight fixed rows."""
    if table is not None:
        return table.select(*schemas.columns(schemas.DIM_CATEGORY))
    return spark.createDataFrame(CATEGORIES, schemas.DIM_CATEGORY)


def dim_platform(spark: SparkSession, table: DataFrame | None = None) -> DataFrame:
    """The platform dimension: the caller's table unchanged, or the nine fixed rows."""
    if table is not None:
        return table.select(*schemas.columns(schemas.DIM_PLATFORM))
    return spark.createDataFrame(PLATFORMS, schemas.DIM_PLATFORM)
