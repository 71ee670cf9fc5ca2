"""Time-based train/test split for evaluating a model on an unseen day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def hold_out_last_date(df: DataFrame, date_column: str) -> tuple[DataFrame, DataFrame]:
    """Split into a training set of rows before the latest date and a test set of rows on that date."""
    last_date = lit(df.agg(F.max(date_column)).first()[0]).cast("date")
    return df.where(col(date_column) < last_date), df.where(
        col(date_column) == last_date
    )
