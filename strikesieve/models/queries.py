"""Named queries that train a model, save it to the warehouse and score with the saved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strikesieve.analytics.returns import settle_expired_ideas
from strikesieve.models import examples, profiles
from strikesieve.models.fitting import StoredClassifier, StoredRegressor
from strikesieve.operators.execution import materialize
from strikesieve.operators.neighbours import nearest_neighbours
from strikesieve.plans.ideas import SINGLE_OPTION_REPORTS, load_dated_ideas
from strikesieve.settings import DEFAULT_SCREEN, Screen
from strikesieve.sources.inputs import Inputs
from strikesieve.sources.warehouse import Warehouse


def _train_and_score(
    model: StoredClassifier | StoredRegressor, examples_df: DataFrame
) -> DataFrame:
    examples_df = materialize(examples_df)
    model.train(examples_df.filter("split = 'train'"))
    return model.score(examples_df)


def similar_companies(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find each company's nearest neighbours by fundamentals, as substitutes for a trade idea's underlying stock."""
    companies_df = profiles.build_company_profiles(Inputs(spark, data_dir).feed)
    return nearest_neighbours(
        profiles.Scaling.of(companies_df).apply(companies_df),
        "symbol",
        profiles.FEATURE_COLUMNS,
        peers,
    )


def fundamentals_clusters(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster companies into eight risk profiles, so that trade ideas can be diversified across them."""
    companies_df = profiles.build_company_profiles(Inputs(spark, data_dir).feed)
    model_table = Warehouse.at(spark, warehouse).table("risk_profiles")
    profiles.fit_clusters(companies_df, model_table)
    return profiles.assign_clusters(companies_df, model_table)


def profitability_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict the probability of positive EBITDA, including for symbols screened out because the provider omits it."""
    model = StoredClassifier(
        Warehouse.at(spark, warehouse), "profitability", examples.PROFITABILITY_FEATURES
    )
    scored_df = _train_and_score(
        model, examples.build_profitability_examples(Inputs(spark, data_dir).feed)
    )
    return scored_df.select("symbol", "split", "label", "probability")


def premium_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    test_from: date = date(2025, 3, 10),
) -> DataFrame:
    """Predict the expected premium of each covered call and short put, to identify unusually high premiums."""
    model = StoredRegressor(
        Warehouse.at(spark, warehouse), "premium", examples.PREMIUM_FEATURES
    )
    ideas_df = load_dated_ideas(Inputs(spark, data_dir), SINGLE_OPTION_REPORTS)
    scored_df = _train_and_score(
        model, examples.build_premium_examples(ideas_df, test_from)
    )
    return scored_df.selectExpr(
        "report", "src_pos", "split", "actual", "greatest(prediction, 0) AS predicted"
    )


def idea_outcome_model(
    spark: SparkSession,
    data_dir: str,
    screen: Screen = DEFAULT_SCREEN,
    warehouse: str | None = None,
    test_from: date = date(2025, 3, 3),
) -> DataFrame:
    """Predict the probability that a short option expires worthless, training on settled ideas."""
    inputs = Inputs(spark, data_dir)
    model = StoredClassifier(
        Warehouse.at(spark, warehouse), "idea_outcome", examples.OUTCOME_FEATURES
    )
    settled_df = settle_expired_ideas(
        load_dated_ideas(inputs), inputs.volume, screen.day
    )
    scored_df = _train_and_score(
        model, examples.build_outcome_examples(settled_df, test_from)
    )
    return scored_df.select("report", "src_pos", "split", "label", "probability")


def next_day_activity_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    test_from: date = date(2025, 3, 10),
) -> DataFrame:
    """Predict the probability that a symbol has unusual volume again the next trading day, to prefetch fundamentals."""
    model = StoredClassifier(
        Warehouse.at(spark, warehouse), "next_day_activity", examples.ACTIVITY_FEATURES
    )
    scored_df = _train_and_score(
        model,
        examples.build_activity_examples(Inputs(spark, data_dir).volume, test_from),
    )
    return scored_df.select("symbol", "day", "split", "label", "probability")
