"""Early warning: how likely accounts are to be At Risk at the next weekly load."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions import round_int
from accountlens.operators.scoring import ScoreInputs, account_stats, account_stats_by_load, as_date, health_value
from accountlens.operators.segments import in_segment


def at_risk_forecast(inp: ScoreInputs, as_of, width: int = 3, prior: float = 5.0) -> DataFrame:
    """Per account the probability of being At Risk one load after ``as_of``.

    Learned from all pairs of consecutive loads up to ``as_of``: of the accounts that had a score within
    ``width`` points of the account's own, nearer ones counting more, the share that was At Risk one load later. ``prior``
    such accounts are added that stay in their segment, so without earlier loads the forecast is that
    nothing changes. Later loads are never read.
    """
    as_of = as_date(as_of)
    known = F.col("snapshot_date") <= F.lit(as_of)
    inp = dataclasses.replace(inp, web=inp.web.where(known), usage=inp.usage.where(known))
    risk = in_segment("At Risk").cast("int")
    scored = account_stats_by_load(inp).select("account_id", "as_of", round_int(health_value()).alias("health_score"))
    following = scored.withColumn("then", F.lead(risk).over(Window.partitionBy("account_id").orderBy("as_of")))
    seen = (following.where(F.col("then").isNotNull()).groupBy("health_score")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("then").alias("at_risk")))

    # Scores are whole numbers from 0 to 100, so both sides of this table are small.
    near = F.explode(F.sequence(F.col("health_score") - width, F.col("health_score") + width))
    weight = width + 1 - F.abs(F.col("own") - F.col("health_score"))
    learned = (seen.withColumn("own", near).groupBy("own")
               .agg(F.sum(weight * F.col("n")).alias("n"), F.sum(weight * F.col("at_risk")).alias("at_risk")))
    now = account_stats(inp, as_of).select("account_id", round_int(health_value()).alias("health_score"))
    share = ((F.coalesce("at_risk", F.lit(0)) + F.lit(prior) * risk) / (F.coalesce("n", F.lit(0)) + F.lit(prior)))
    return (now.join(learned, F.col("health_score") == F.col("own"), "left")
            .select("account_id", F.lit(as_of).alias("as_of"), share.cast("double").alias("probability")))
