"""Persistable Spark ML feature engineering stages that let a saved model accept raw transactions."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from scoreloom.functions.numbers import finite_or_null
from scoreloom.functions.times import parse_time
from scoreloom.operators.features import with_customer_statistics, with_date_parts
from scoreloom.schema import (
    CUSTOMER_ID,
    CUSTOMER_STATS,
    TXN_TIME,
    RAW_TXN_TIME,
    RawColumns,
    quote_identifier,
)


class TimeParts(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``txn_time`` and its UTC hour, day, month and year. Invalid timestamp strings produce nulls."""

    timeCol = Param(
        Params._dummy(),
        "timeCol",
        "the time, as text or a timestamp",
        TypeConverters.toString,
    )

    def __init__(self, *, timeCol: str = RAW_TXN_TIME):
        super().__init__()
        self._set(timeCol=timeCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col_name = self.getOrDefault(self.timeCol)
        time_col = col(quote_identifier(col_name))
        is_string = isinstance(dataset.schema[col_name].dataType, StringType)
        return with_date_parts(
            dataset.withColumn(
                TXN_TIME, parse_time(time_col) if is_string else time_col
            )
        )


class CustomerStatistics(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ``amount`` feature and four per-customer amount statistics, computed over the input DataFrame."""

    customerCol = Param(
        Params._dummy(), "customerCol", "the customer id", TypeConverters.toString
    )
    amountCol = Param(
        Params._dummy(), "amountCol", "the signed amount", TypeConverters.toString
    )

    def __init__(self, *, customerCol: str = CUSTOMER_ID, amountCol: str = "amount"):
        super().__init__()
        self._set(customerCol=customerCol, amountCol=amountCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        customer_col, amount_col = (
            quote_identifier(self.getOrDefault(param))
            for param in (self.customerCol, self.amountCol)
        )
        keyed_df = dataset.withColumns(
            {"_customer": col(customer_col), "amount": finite_or_null(amount_col)}
        )
        return with_customer_statistics(
            keyed_df.drop(*CUSTOMER_STATS), key="_customer"
        ).drop("_customer")


def build_feature_stages(columns: RawColumns) -> list[Transformer]:
    """Build the stages that derive the 17 features from raw transactions."""
    return [
        TimeParts(timeCol=columns.time),
        CustomerStatistics(customerCol=columns.customer, amountCol=columns.amount),
    ]


def split_feature_stages(model: PipelineModel) -> tuple[PipelineModel, PipelineModel]:
    """Split a model into its feature engineering stages and the remaining stages, which expect precomputed features."""
    feature_stages = [
        stage
        for stage in model.stages
        if isinstance(stage, TimeParts | CustomerStatistics)
    ]
    return PipelineModel(feature_stages), PipelineModel(
        model.stages[len(feature_stages) :]
    )
