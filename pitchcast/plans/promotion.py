"""Champion/challenger promotion: register a candidate only if it outperforms the live model.

Test rows are excluded from all fitting, including imputation, to avoid leakage. The test F1 of the
candidate and the champion are logged in ``runs``, and a promoted model is saved to ``registry``.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.metrics import confusion_aggregates, f1_score
from pitchcast.models.catalog import Catalog, load_latest_model
from pitchcast.models.experiment import find_run, log_run, training_token
from pitchcast.models.grid import Hyperparameters, boosting
from pitchcast.models.model import Model
from pitchcast.models.registry import Registry
from pitchcast.models.scorer import Scorer
from pitchcast.operators.form import Form
from pitchcast.operators.preparation import Prepared, prepare_from_train_rows
from pitchcast.operators.splitting import EXPERIMENT_SEED
from pitchcast.plans.training import BEST_BOOSTING, STANDARD_FOREST, fit_model
from pitchcast.schema import FEATURES, LABEL, LEAD_KEY
from pitchcast.session import materialize_as_parquet
from pitchcast.sources.store import Workspace
from pitchcast.sources.tables import read_required

CHALLENGER_BOOSTING = boosting(n_estimators=100, max_depth=5)
CANDIDATES = (BEST_BOOSTING, STANDARD_FOREST)
_LEAD = ("lead_id", LABEL, "split")


def retrain_against_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    setting: Hyperparameters = CHALLENGER_BOOSTING,
) -> DataFrame:
    """Train a candidate and register it only if it beats the live model on the same test rows.

    The live model is the last one promoted in this workspace, or else the latest in the input tables.
    """
    workspace = Workspace.open(spark, output_dir)
    registry_store = workspace.store("registry")
    live_scorer = Scorer(
        Form.load(spark, data_dir),
        load_latest_model(spark, data_dir, registry_store.path),
    )
    leads_df = live_scorer.score_leads(read_required(spark, data_dir, "leads"))
    prepared = _prepare_and_materialize(
        leads_df.withColumnRenamed("prediction", "live_prediction"), "live_prediction"
    )
    candidate = fit_model(prepared, setting)
    predictions_df = candidate.ensemble.score(prepared.rows).withColumnRenamed(
        "prediction", "fresh_prediction"
    )
    predictions_df = materialize_as_parquet(
        predictions_df.select(*_LEAD, "live_prediction", "fresh_prediction"), "scores"
    )

    live_f1 = _compute_test_f1(predictions_df, "live_prediction")
    candidate_f1 = _compute_test_f1(predictions_df, "fresh_prediction")
    token = training_token(prepared, [setting])
    metrics = {"live_f1_score": live_f1, "f1_score": candidate_f1}
    log_run(
        workspace.store("runs"),
        token,
        f"Retrain_{setting.family}",
        setting,
        metrics,
        candidate,
    )
    if is_promoted := candidate_f1 > live_f1:
        Registry(registry_store, live_scorer.model.version).register(
            candidate, candidate_f1, token
        )
    return predictions_df.withColumn("promoted", F.lit(is_promoted))


def registry_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Hyperparameters] = CANDIDATES,
) -> DataFrame:
    """Evaluate each candidate in turn against the latest version, and deploy the final champion.

    ``registry`` is seeded with the models in the input tables. Returns every labelled lead's score
    from each of those models and each candidate, with missing values set to the form's defaults.
    A restart reuses the logged candidate and champion version without refitting or re-registering.
    """
    workspace = Workspace.open(spark, output_dir)
    catalog = Catalog.load(spark, data_dir)
    registry = Registry(workspace.store("registry"))
    form = Form.load(spark, data_dir)
    catalog.require_a_model()
    for version in catalog.versions:
        catalog.copy_to(registry, version)
    leads_df = read_required(spark, data_dir, "leads")
    prepared = _prepare_and_materialize(
        leads_df.withColumn("given", F.struct(*FEATURES)), "given"
    )

    def score(model: Model) -> DataFrame:
        scored_df = Scorer(form, model).score_leads(
            prepared.rows.select(*_LEAD, "given.*")
        )
        return scored_df.select(*_LEAD, "probability", "prediction")

    @cache
    def score_version(version: int) -> DataFrame:
        return score(Model.load(registry.commits()[version]))

    model_results = [(None, version, None) for version in catalog.versions]
    model_results += [
        _train_and_promote_if_better(workspace, prepared, setting, score, score_version)
        for setting in candidates
    ]
    deployed_version = registry.deploy_newest(workspace.store("deployment")).version
    scored_dfs = [
        (score(model) if version is None else score_version(version)).select(
            F.lit(model_no).alias("model_no"),
            "*",
            F.lit(version).cast("bigint").alias("model_version"),
            F.lit(champion_version).cast("bigint").alias("rival_version"),
            F.lit(version == deployed_version).alias("is_deployed"),
        )
        for model_no, (model, version, champion_version) in enumerate(model_results, 1)
    ]
    return reduce(DataFrame.unionByName, scored_dfs)


def _train_and_promote_if_better(
    workspace: Workspace,
    prepared: Prepared,
    setting: Hyperparameters,
    score: Callable[[Model], DataFrame],
    score_version: Callable[[int], DataFrame],
) -> tuple[Model, int | None, int]:
    """Train a candidate; return it, its version (None unless promoted) and the champion's version."""
    registry = Registry(workspace.store("registry"))
    runs_store = workspace.store("runs")
    token = training_token(prepared, [setting])
    run_name = f"Candidate_{setting.family}"
    if not (run := find_run(runs_store, token, run_name)):
        champion_version = max(registry.commits())
        model = fit_model(prepared, setting)
        f1 = {
            "live_f1_score": _compute_test_f1(score_version(champion_version)),
            "f1_score": _compute_test_f1(score(model)),
        }
        run = log_run(
            runs_store,
            token,
            run_name,
            setting,
            f1,
            model,
            {"rival_version": champion_version, **f1},
        )
    model = Model.load(run)
    champion_version = run.details["rival_version"]
    f1 = run.details["f1_score"]
    if f1 > run.details["live_f1_score"] and champion_version == max(
        registry.commits()
    ):
        registry.register(model, f1, token)
    return model, registry.version_from(token), champion_version


def _prepare_and_materialize(leads: DataFrame, keep: str) -> Prepared:
    prepared = prepare_from_train_rows(leads, LEAD_KEY, EXPERIMENT_SEED, [keep])
    # Parquet allows column pruning: training reads only encoded columns, scoring only raw ones.
    return replace(prepared, rows=materialize_as_parquet(prepared.rows, "prepared"))


def _compute_test_f1(rows: DataFrame, prediction: str = "prediction") -> float:
    confusion_df = rows.filter(F.col("split") == "test").agg(
        *confusion_aggregates(F.col(LABEL), F.col(prediction))
    )
    return confusion_df.select(f1_score()).first()[0]
