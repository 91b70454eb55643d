"""Connected-component labelling for near-duplicate graphs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from civicroles.operators.components import connected_components
from civicroles.operators.skew import lowest, with_group_aggregates
from civicroles.session import checkpoint


def propagate_min_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``label`` with the minimum label reachable over edges (``node``, ``other``).

    Adds ``component``, a representative node that identifies the component even if labels are null or not unique.
    """
    with_components = nodes.join(
        connected_components(edges).hint("merge"), "node", "left"
    )
    labelled = with_group_aggregates(
        checkpoint(with_components), ["component"], {"lowest": lowest("label")}, "node"
    )
    return labelled.withColumns(
        {
            "label": coalesce("lowest", "label"),
            "component": coalesce("component", "node"),
        }
    ).drop("lowest")
