"""Connected pieces settle quickly whatever the order of the node ids."""

from tidemesh.operators.components import component_labels, connected_labels


def test_long_strip_numbered_from_its_far_end(spark):
    strip = spark.range(1, 500).selectExpr("500 - id as src", "501 - id as dst")
    labels = connected_labels(strip).collect()
    assert len(labels) == 500 and {r.component for r in labels} == {1}


def test_meshes_stay_apart(spark):
    edges = spark.createDataFrame([(1, 5, 3), (1, 3, 9), (2, 3, 4), (1, 7, 8)], "mesh_id int, src int, dst int")
    got = {(r.mesh_id, r.node_id): r.component for r in component_labels(edges).collect()}
    assert got == {(1, 3): 3, (1, 5): 3, (1, 9): 3, (1, 7): 7, (1, 8): 7, (2, 3): 3, (2, 4): 3}
