"""MLlib pre- and post-processing stages for a classifier, usable in any ``Pipeline`` and persisted with it."""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.models.calibration import (
    CalibrationMap,
    get_calibration_method,
    fraud_rate_by_score,
)
from txnrisk.models.categories import FrequencyEncoder
from txnrisk.models.inputs import FeatureMatrix
from txnrisk.operators.costs import (
    DEFAULT_THRESHOLD,
    FALSE_BLOCK_COST,
    select_min_cost_threshold,
    decision,
    sweep_thresholds,
)

# MLlib's trees reject nulls. A sentinel below every real value lets a single split isolate missing values.
MISSING_VALUE = -1e30


def param(name: str, description: str) -> Param:
    return Param(Params._dummy(), name, description)


class Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments and use default params persistence."""

    defaults: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)


class StageWithTable(Stage):
    """A fitted stage with a ``table`` DataFrame, saved as Parquet without collecting it to the driver."""

    def __init__(self, table: DataFrame | None = None, **params):
        super().__init__(**params)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.table.write.parquet(f"{path}/data")
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> StageWithTable:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/data")
        return stage


class _EncodingParams(Params):
    missingValue = param("missingValue", "what a null, NaN or absent number becomes")


class InputEncoder(Stage, Estimator, _EncodingParams):
    """Selects input columns from the schema and fits a frequency encoding for the categorical ones."""

    defaults = {"missingValue": MISSING_VALUE}

    def _fit(self, train_df: DataFrame) -> "InputEncoderModel":
        matrix = FeatureMatrix.fit(train_df)
        return InputEncoderModel(
            matrix.encoder.table,
            inputTypes={
                name: dtype
                for name, dtype in train_df.dtypes
                if name in (*matrix.numeric, *matrix.encoder.columns)
            },
            categoricalCols=matrix.encoder.columns,
            missingValue=self.getOrDefault("missingValue"),
        )


class InputEncoderModel(StageWithTable, Model, _EncodingParams):
    """Adds the ``features`` vector column. An absent input column is treated as missing in every row."""

    inputTypes = param("inputTypes", "the name and SQL type of each input")
    categoricalCols = param(
        "categoricalCols", "the inputs that are replaced by their training frequency"
    )

    _matrix: FeatureMatrix | None = None

    @property
    def input_types(self) -> dict[str, str]:
        return self.getOrDefault("inputTypes")

    @property
    def matrix(self) -> FeatureMatrix:
        if self._matrix is None:
            encoder = FrequencyEncoder(self.table, self.getOrDefault("categoricalCols"))
            self._matrix = FeatureMatrix(
                [name for name in self.input_types if name not in encoder.columns],
                encoder,
            )
        return self._matrix

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded_df = self.matrix.transform(df, self.getOrDefault("missingValue"))
        return encoded_df.withColumn(
            "features", array_to_vector("feature_values")
        ).drop("feature_values")


class RawScore(Stage, Transformer):
    """Replaces a classifier's input and output vectors with ``raw_score``, the uncalibrated fraud probability."""

    trainedWith = param("trainedWith", "the classifier's settings, for the record")

    def _transform(self, predictions: DataFrame) -> DataFrame:
        scored_df = predictions.withColumn(
            "raw_score", vector_to_array("probability")[1]
        )
        return scored_df.drop("features", "rawPrediction", "probability")


class _CalibrationParams(HasInputCol, HasOutputCol):
    method = param("method", "isotonic or sigmoid")


class Calibrator(Stage, Estimator, _CalibrationParams, HasLabelCol):
    """Fits a score-to-probability calibration map on any DataFrame with scores and labels."""

    defaults = {
        "method": "isotonic",
        "inputCol": "raw_score",
        "labelCol": "is_fraud",
        "outputCol": "fraud_probability",
    }

    def _fit(self, scored_df: DataFrame) -> "CalibratorModel":
        scores_and_labels = (
            scored_df.select(self.getInputCol(), self.getLabelCol())
            .toDF("score", "is_fraud")
            .dropna()
        )
        calibration_map = get_calibration_method(self.getOrDefault("method")).fit(
            fraud_rate_by_score(scores_and_labels)
        )
        return self._copyValues(CalibratorModel(fitted=calibration_map._asdict()))


class CalibratorModel(Stage, Model, _CalibrationParams):
    """Adds the calibrated probability, which is null where the score is null or NaN."""

    fitted = param("fitted", "the knots or coefficients of the map")

    @property
    def map(self) -> CalibrationMap:
        return get_calibration_method(self.getOrDefault("method"))(
            **self.getOrDefault("fitted")
        )

    def _transform(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.withColumn(
            self.getOutputCol(),
            self.map.apply(F.nanvl(self.getInputCol(), F.lit(None))),
        )


class CostThreshold(Stage, Estimator):
    """Selects the ``fraud_probability`` threshold that minimizes total cost, given labels and amounts."""

    falseBlockCost = param(
        "falseBlockCost", "what blocking a legitimate transaction costs"
    )

    defaults = {"falseBlockCost": FALSE_BLOCK_COST}

    def _fit(self, scored_df: DataFrame) -> "CostThresholdModel":
        input_df = scored_df.selectExpr(
            "fraud_probability as score", "is_fraud", "transaction_amt"
        )
        costs = sweep_thresholds(
            input_df, false_block_cost=self.getOrDefault("falseBlockCost")
        )
        return CostThresholdModel(
            threshold=select_min_cost_threshold(costs).first().threshold
        )


class CostThresholdModel(Stage, Model):
    """Adds the ``threshold`` and ``decision`` columns."""

    threshold = param("threshold", "the least probability that is blocked")

    defaults = {"threshold": DEFAULT_THRESHOLD}

    def _transform(self, scored_df: DataFrame) -> DataFrame:
        with_threshold_df = scored_df.withColumn(
            "threshold", F.lit(self.getOrDefault("threshold"))
        )
        return with_threshold_df.withColumn("decision", decision("fraud_probability"))
