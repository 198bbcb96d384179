"""Row-wise rules that define products, brands, nests and firms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import tobacco
from shelfspark.functions.codes import manufacturer_prefix
from shelfspark.functions.keywords import is_listed_brand
from shelfspark.functions.numbers import any_set
from shelfspark.functions.text import (
    clean_label,
    contains_pattern,
    is_blank,
    null_to_empty,
    strip,
)
from shelfspark.operators.sales import Transform, with_packs_per_item

CIGARETTE = "cigarette"
GENERIC = "generic"

_CIGARETTE_FLAGS = (*tobacco.STYLE_FLAGS, *tobacco.GENERIC_FLAGS, "cigarettes")
PRODUCT_FLAGS = (*_CIGARETTE_FLAGS, *tobacco.OTHER_TOBACCO)


@dataclass(frozen=True)
class ProductScheme:
    """A strategy for mapping UPCs to panel products.

    Attributes:
        describe: transform that filters out UPCs excluded from the panel and labels the rest.
        flags: binary columns that are always present in the panel.
        pools_codes: whether multiple UPCs can map to one product.
    """

    describe: Transform
    flags: tuple[str, ...]
    pools_codes: bool


def clean_products(products: DataFrame) -> DataFrame:
    """Trim the brand, default missing flag columns to 0 and add ``packs_per_item``."""
    brand = (
        strip("brand") if "brand" in products.columns else F.lit(None).cast("string")
    )
    missing_flags = {
        flag: F.lit(0) for flag in PRODUCT_FLAGS if flag not in products.columns
    }
    return with_packs_per_item(products.withColumns({"brand": brand, **missing_flags}))


def with_inferred_categories(enriched_catalog: DataFrame) -> DataFrame:
    """Infer the ``cigarettes`` and ``generic_hardcoded`` flags that a curator would otherwise set.

    A UPC is generic if its description marks it as such. It is a cigarette unless it is unbranded,
    non-generic and described as other tobacco or an accessory.
    """
    is_non_cigarette = (
        contains_pattern(null_to_empty("descrip"), tobacco.NON_CIGARETTE_PATTERN)
        & is_blank("brand")
        & ~any_set("generic")
    )
    return enriched_catalog.withColumns(
        {
            "cigarettes": (~is_non_cigarette).cast("int"),
            "generic_hardcoded": F.col("generic"),
        }
    )


def is_labelled() -> Column:
    """Return whether a product is branded, a confirmed generic or non-cigarette tobacco."""
    return ~is_blank("brand") | any_set("generic_hardcoded", *tobacco.OTHER_TOBACCO)


def per_code_products(products: DataFrame) -> DataFrame:
    """Map each cigarette UPC to its own product, assigning the brand ``Generic`` to confirmed generics."""
    cigarettes = clean_products(products).filter(
        ~is_blank("brand") | any_set("cigarettes", "generic_hardcoded")
    )
    return _with_product_keys(
        cigarettes.filter("upc != ''").withColumns(
            {
                "brand": F.when(any_set("generic_hardcoded"), "Generic").otherwise(
                    F.col("brand")
                ),
                "cigarettes": F.lit(1),
                "prod_type": F.lit(CIGARETTE),
                "prod_id": F.col("upc"),
            }
        )
    )


def pooled_products(
    products: DataFrame, excluded_brands: Sequence[str] = tobacco.EXCLUDED_BRANDS
) -> DataFrame:
    """Keep branded cigarettes at UPC level; pool generics, cigars, snuff and loose tobacco into one product each."""
    product_type = F.coalesce(
        *[F.when(any_set(flag), flag) for flag in tobacco.OTHER_TOBACCO],
        F.lit(CIGARETTE),
    )
    is_non_cigarette = F.col("prod_type") != CIGARETTE
    return _with_product_keys(
        clean_products(products)
        .filter(
            F.col("upc").isNotNull()
            & is_labelled()
            & ~is_listed_brand("brand", excluded_brands)
        )
        .withColumns(
            {
                "prod_type": product_type,
                "cigarettes": any_set("cigarettes", "generic_hardcoded").cast("int"),
            }
        )
        .withColumn(
            "prod_id",
            F.when(is_non_cigarette, F.col("prod_type"))
            .when(is_blank("brand"), GENERIC)
            .otherwise(F.col("upc")),
        )
    )


PER_CODE = ProductScheme(per_code_products, _CIGARETTE_FLAGS, pools_codes=False)


def pooled(excluded_brands: Sequence[str] = tobacco.EXCLUDED_BRANDS) -> ProductScheme:
    """Return a product scheme that applies :func:`pooled_products`."""
    return ProductScheme(
        partial(pooled_products, excluded_brands=excluded_brands),
        PRODUCT_FLAGS,
        pools_codes=True,
    )


def brand_key() -> Column:
    """Return a panel row's brand key for analysis; all generic and unbranded products share one key."""
    is_generic = is_blank("brand_clean") | any_set("generic_hardcoded")
    return F.when(is_generic, GENERIC).otherwise(F.col("brand_clean"))


def nest() -> Column:
    """Derive the nest, ``generic`` or ``branded``, from ``brand_key``."""
    return F.when(F.col("brand_key") == GENERIC, GENERIC).otherwise("branded")


def firm_id(brand_col: str, is_generic: Column, prefix_length: int) -> Column:
    """Identify the firm that owns a product by its brand, or by its UPC manufacturer prefix for generics."""
    return F.when(is_generic, manufacturer_prefix("prod_id", prefix_length)).otherwise(
        F.col(brand_col)
    )


def _with_product_keys(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            "prod_key": F.expr("concat(prod_type, '|', prod_id)"),
            "brand_clean": clean_label("brand"),
        }
    )
