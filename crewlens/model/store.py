"""Load the published model from an output folder and score current employees with it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewlens.errors import require
from crewlens.model.boosting import RiskModel
from crewlens.operators.integration import integrate
from crewlens.sinks.releases import OutputFolder
from crewlens.sources.tables import CORE_TABLES, read_tables

MODEL = "model"


def load_published_model(output: OutputFolder) -> RiskModel:
    """Load the latest published model and its category encodings from an output folder."""
    return RiskModel.load(output.spark, output.latest().location(MODEL))


def score_employees(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Integrate and rescore the employees in `data_dir` to cover those hired since training."""
    model = load_published_model(OutputFolder(spark, model_dir))
    return model.score(integrate(*read_tables(spark, data_dir, *CORE_TABLES)))


def require_scores(scored: DataFrame) -> None:
    """Fail if any risk score is null, since those employees would be treated as not at risk."""
    require(
        scored.where(col("risk_score").isNull()).isEmpty(),
        "employees lack a risk score",
    )
