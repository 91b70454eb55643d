"""Entity resolution for job openings and employer names using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    struct,
    when,
)

from civicroles.functions.expressions import first_match
from civicroles.functions.keys import opening_key
from civicroles.functions.status import ORGANIZATION_TYPES, is_active
from civicroles.functions.text import fold, null_if_empty
from civicroles.operators.components import EDGES_PER_TASK, group_by_shared_links
from civicroles.operators.skew import (
    distinct_count_aggregate,
    lowest,
    count_aggregate,
    total,
    with_group_aggregates,
)
from civicroles.session import checkpoint


def cluster_openings(
    jobs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Cluster active postings that share an application URL, a fingerprint or a title and state."""
    active_jobs = jobs.filter(is_active()).withColumnRenamed("id", "node")
    match_keys = {
        "url": null_if_empty("application_url"),
        "fingerprint": null_if_empty("fingerprint"),
        "title": when(lower("title").rlike("[a-z0-9]"), opening_key()),
    }
    prefixed_keys = array(
        *(concat(lit(f"{key_type} "), value) for key_type, value in match_keys.items())
    )
    memberships = active_jobs.select(
        "node", explode(prefixed_keys).alias("link")
    ).dropna()
    clustered = active_jobs.select("node", "source").join(
        group_by_shared_links(memberships, edges_per_task), "node", "left"
    )
    aggregates = {
        "lowest": lowest("node"),
        "rows": count_aggregate(),
        "sources": distinct_count_aggregate("source"),
    }
    return with_group_aggregates(
        clustered, ["component"], aggregates, "node"
    ).selectExpr(
        "node as id",
        "coalesce(lowest, node) as cluster_id",
        "coalesce(rows, 1L) as cluster_size",
        "coalesce(sources, 1L) as source_count",
    )


def group_employers(jobs: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Group employer names that share application URLs and assign each group a canonical name and type."""
    named_jobs = jobs.withColumn("node", fold("organization")).filter(col("node") != "")
    memberships = (
        named_jobs.select("node", null_if_empty("application_url").alias("link"))
        .dropna()
        .distinct()
    )
    name_counts = named_jobs.groupBy("node").agg(
        F.count("*").alias("postings"),
        *(
            count_if(col("organization_type") == org_type).alias(org_type)
            for org_type in ORGANIZATION_TYPES
        ),
    )
    joined = name_counts.join(
        group_by_shared_links(memberships, edges_per_task), "node", "left"
    )
    clustered = checkpoint(
        joined.withColumn("component", coalesce("component", "node"))
    )
    aggregates = {
        "main_name": lowest(struct(-col("postings"), "node"), "node"),
        "alias_count": count_aggregate(),
        **{f"all_{org_type}": total(org_type) for org_type in ORGANIZATION_TYPES},
    }
    type_counts = {
        org_type: col(f"all_{org_type}") for org_type in sorted(ORGANIZATION_TYPES)
    }
    max_count = greatest(*type_counts.values())
    group_type = first_match(
        [
            (max_count == 0, "unknown"),
            *(
                (count == max_count, org_type)
                for org_type, count in type_counts.items()
            ),
        ]
    )
    return with_group_aggregates(clustered, ["component"], aggregates, "node").select(
        col("node").alias("employer_name"),
        "postings",
        "main_name",
        "alias_count",
        group_type.alias("group_type"),
    )
