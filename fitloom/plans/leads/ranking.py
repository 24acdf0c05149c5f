"""Ranking and evaluation steps shared by all lead models."""

from pyspark.sql import DataFrame

from fitloom.operators.ranking import exact_auc, roc_curve, with_rank
from fitloom.plans.leads.profile import overall_hit_ratio
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import Source
from fitloom.workspace import run_concurrently, materialize


def rank_and_evaluate(
    scored_df: DataFrame, source: Source, outputs: Outputs, **model_reports: DataFrame
) -> DataFrame:
    """Rank test leads by ``prob_sale``. Writes ``ranking``, ``roc_points``, ``auc``, ``hit_ratio`` and the reports."""
    scored_df = materialize(
        scored_df.select("lead_id", "company_name", "prob_sale", "sale")
    )

    def write_ranking() -> DataFrame:
        ranked_df = with_rank(scored_df, "prob_sale", "lead_id", "sale_rank")
        return outputs.write(
            "ranking", ranked_df.select("lead_id", "sale_rank", *scored_df.columns[1:])
        )

    return run_concurrently(
        outputs.spark,
        write_ranking,
        lambda: outputs.write("roc_points", roc_curve(scored_df, "prob_sale", "sale")),
        lambda: outputs.report(auc=exact_auc(scored_df, "prob_sale", "sale")),
        lambda: outputs.report(
            hit_ratio=overall_hit_ratio(outputs.spark, source), **model_reports
        ),
    )[0]
