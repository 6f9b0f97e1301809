from alertrisk.operators.feature_sets import FEATURE_SETS, expand_feature_sets
from alertrisk.queries.features import FEATURE_NAMES
from tests.support import get_executed_plan


def test_feature_set_vectors_are_built_in_one_projection_outside_the_generator(spark):
    feature_exprs = (f"nullif(id, 1) AS {name}" for name in FEATURE_NAMES)
    features_df = spark.range(3).selectExpr(
        "id AS alert_key", "0 AS sar_flag", *feature_exprs
    )
    expanded_df = expand_feature_sets(features_df.checkpoint())
    vector_nodes = [
        node
        for node in get_executed_plan(expanded_df).splitlines()
        if "coalesce" in node
    ]
    assert len(vector_nodes) == 1 and "Project" in vector_nodes[0]
    assert expanded_df.count() == 3 * len(FEATURE_SETS)
