"""Provider network analysis based on shared patients and patient transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from claimlake.functions.numbers import floor_divide, ratio
from claimlake.operators.graphs import connected_components, page_rank
from claimlake.operators.joins import lookup
from claimlake.operators.ordering import with_previous_row
from claimlake.operators.overlap import find_spanning_links
from claimlake.workspace import materialize


def care_networks(
    claims: DataFrame, min_patients: int = 3, min_percent: int = 10
) -> DataFrame:
    """Group providers into connected components, each identified by its lowest provider ID.

    Two providers are connected when they share at least ``min_patients`` patients, who make up at
    least ``min_percent`` percent of each provider's patients.
    """

    def get_min_overlap(patient_count: Column) -> Column:
        return greatest(
            lit(min_patients), floor_divide(patient_count * min_percent + 99, 100)
        )

    provider_patients = materialize(
        claims.select("provider_id", "patient_id").dropna().distinct()
    )
    memberships = provider_patients.toDF("set", "member").withColumn(
        "marked", lit(False)
    )
    components = connected_components(
        find_spanning_links(memberships, get_min_overlap), "set_a", "set_b"
    )
    component_sizes = components.groupBy(col("component").alias("network_id")).count()
    return (
        provider_patients.groupBy("provider_id")
        .agg(count("*").alias("patient_count"))
        .join(
            components.withColumnRenamed("node", "provider_id"), "provider_id", "left"
        )
        .withColumn("network_id", coalesce("component", "provider_id"))
        .transform(lookup, component_sizes, ["network_id"])
        .select(
            "provider_id",
            "patient_count",
            "network_id",
            (coalesce("count", lit(0)) + 1).alias("network_size"),
        )
    )


def continuity_of_care(claims: DataFrame) -> DataFrame:
    """Compute each patient's usual provider and continuity of care metrics.

    A visit is a distinct service date with a provider, regardless of the number of claims.
    ``continuity_index`` is the Bice-Boxerman index: the probability that two of the patient's
    visits were to the same provider.
    """
    visits = col("visits")
    total_visits = F.sum(visits)
    return (
        claims.dropna(subset=["patient_id", "provider_id", "service_date"])
        .groupBy("patient_id", "provider_id")
        .agg(count_distinct("service_date").alias("visits"))
        .groupBy("patient_id")
        .agg(
            total_visits.alias("visit_count"),
            count("*").alias("provider_count"),
            min_by("provider_id", struct(-visits, "provider_id")).alias(
                "usual_provider_id"
            ),
            ratio(F.max(visits), total_visits).alias("usual_provider_share"),
            ratio(F.sum(visits**2 - visits), total_visits**2 - total_visits).alias(
                "continuity_index"
            ),
        )
    )


def provider_pagerank(claims: DataFrame, max_days: int = 30) -> DataFrame:
    """Rank providers by PageRank on the graph of patient transitions between providers.

    A transition is two consecutive claims for a patient at different providers within ``max_days``.
    """
    visit_cols = ["patient_id", "provider_id", "service_date"]
    visits = claims.dropna(subset=visit_cols).select(*visit_cols, "claim_id")
    is_transition = (
        (col("previous.patient_id") == col("patient_id"))
        & (col("previous.provider_id") != col("provider_id"))
        & (datediff("service_date", "previous.service_date") <= max_days)
    )
    inbound_counts = materialize(
        with_previous_row(
            visits, ["patient_id", "service_date", "claim_id"], visit_cols
        )
        .groupBy(
            when(is_transition, col("previous.provider_id")).alias("source"),
            col("provider_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    edges = inbound_counts.dropna(subset=["source"])

    def get_weighted_degree(node_col: str, output_col: str) -> DataFrame:
        return edges.groupBy(col(node_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        page_rank(inbound_counts.select(col("target").alias("node")).distinct(), edges)
        .join(get_weighted_degree("target", "moves_in"), "node", "left")
        .join(get_weighted_degree("source", "moves_out"), "node", "left")
        .fillna(0, ["moves_in", "moves_out"])
        .withColumnsRenamed({"node": "provider_id", "score": "flow_score"})
        .select("provider_id", "moves_in", "moves_out", "flow_score")
    )
