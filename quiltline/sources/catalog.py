"""The XML product catalogue.

The catalogue document ``<products>`` arrives as one row per ``<product>``
element. Each element is parsed on its own with Spark's XML parser
(``from_xml``): attributes get a leading underscore, entities are decoded and
surrounding white space is dropped. Numeric values are read as text and cast
afterwards, so one bad number nulls only its own field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiltline.schemas import PRODUCT_XML_SCHEMA


def parse_product_elements(catalog: DataFrame, xml_col: str = "xml") -> DataFrame:
    """One row per ``<product>`` element, nested as the XML is."""
    return catalog.select(
        F.from_xml(F.col(xml_col), PRODUCT_XML_SCHEMA, {"mode": "PERMISSIVE"}).alias("p"))


def build_products(catalog: DataFrame) -> DataFrame:
    """Products dimension: flat attributes and prices as doubles; products
    whose price has no numeric ``usd`` value are left out."""
    p = parse_product_elements(catalog)
    return (p.select(
                F.col("p._product_id").alias("product_id"),
                F.trim("p.color").alias("color"),
                F.trim("p.model_name").alias("model_name"),
                F.trim("p.model_number").alias("model_number"),
                F.trim("p.size").alias("size"),
                F.trim("p.price._base_price").try_cast("double").alias("base_price"),
                F.trim("p.price._color_adj").try_cast("double").alias("color_adj"),
                F.trim("p.price._size_adj").try_cast("double").alias("size_adj"),
                F.when(F.trim("p.price.usd").rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"),
                       F.trim("p.price.usd").try_cast("double")).alias("price"))
            .filter(F.col("price").isNotNull()))
