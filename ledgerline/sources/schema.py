"""The fixed five-column schema of a sales transaction."""

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

SALES_COLUMNS = ["product_id", "category", "sales_amount", "quantity", "date"]

SALES_SCHEMA = StructType(
    [
        StructField("product_id", StringType(), True),
        StructField("category", StringType(), True),
        StructField("sales_amount", DoubleType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("date", StringType(), True),
    ]
)
