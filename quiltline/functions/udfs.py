"""User-defined functions: row-at-a-time Python, vectorised pandas, and
catalog SQL functions.

Built-in functions stay the default (they run inside generated code). These
exist for logic that users keep in Python or want to call by name from SQL;
SQL functions are inlined by the optimiser like any expression, and the
pandas variant moves whole Arrow batches instead of single rows.
"""


import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _first_letter(text):
    """First character (code point) of a text; null for null or empty."""
    return text[0] if text else None


first_letter = F.udf(_first_letter, T.StringType())


@pandas_udf(T.StringType())
def first_letter_vectorized(texts: pd.Series) -> pd.Series:
    """The same first letter, one Arrow batch at a time."""
    return texts.str.slice(0, 1).where(texts.str.len() > 0, None)


def register_first_letter(spark: SparkSession, name: str = "first_letter") -> str:
    """Register the row-at-a-time function under ``name`` for SQL use."""
    spark.udf.register(name, first_letter)
    return name


# Sale announcement: 'The <name> is on sale for $<price>' at 80% of the list
# price, the price first truncated to a whole number, the result rounded half
# up and written without decimals.
SALE_ANNOUNCEMENT_SQL = """
CREATE OR REPLACE FUNCTION {name}(item_name STRING, list_price DOUBLE)
RETURNS STRING
COMMENT 'Sale announcement at 80% of the list price'
RETURN concat('The ', item_name, ' is on sale for $',
              CAST(round(CAST(list_price AS INT) * 0.8, 0) AS STRING))
"""

# Size label of a shop item id: the first matching rule wins.
SIZE_LABEL_SQL = """
CREATE OR REPLACE FUNCTION {name}(item_id STRING)
RETURNS STRING
COMMENT 'Size label from the item id prefix and suffix'
RETURN CASE
  WHEN startswith(item_id, 'MT_') AND endswith(item_id, '_K') THEN 'king mattress'
  WHEN startswith(item_id, 'MT_') AND endswith(item_id, '_Q') THEN 'queen mattress'
  WHEN startswith(item_id, 'MT_') THEN 'other mattress'
  WHEN startswith(item_id, 'PW_') AND endswith(item_id, '_K') THEN 'king pillow'
  WHEN startswith(item_id, 'PW_') THEN 'standard pillow'
  ELSE 'unknown'
END
"""


def register_sql_function(spark: SparkSession, ddl: str, name: str) -> str:
    """Create (or replace) a catalog SQL function from a DDL template."""
    spark.sql(ddl.format(name=name))
    return name
