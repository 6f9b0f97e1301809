import numpy as np
from alertrisk.operators.joins import attach
from tests.support import frame, get_executed_plan


def test_large_embedding_lookup_is_not_broadcast(spark):
    alerts_df = spark.range(250_000).selectExpr(
        "id AS alert_key", "md5(string(id)) AS digest"
    )
    joined_df = attach(
        alerts_df,
        alerts_df.selectExpr("digest", "alert_key / 2 AS x"),
        ["digest"],
        at_most=250_000,
    )
    assert (
        "Broadcast" not in get_executed_plan(joined_df)
        and joined_df.where("2 * x = alert_key").count() == 250_000
    )
