"""Segments of patients with similar cost and use, by k-means."""

from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, broadcast, lit, log1p, row_number

from claimlake.defaults import SEED
from claimlake.errors import ModelFitError
from claimlake.functions.numbers import mean
from claimlake.gold.kpis import patient_totals
from claimlake.models.features import deviation
from claimlake.workspace import cached, materialize

_MEASURES = ("claim_count", "inpatient_claim_count", "total_paid_amount")
_POINTS_PER_PARTITION = 100_000
_ATTEMPTS = 10
_ITERATIONS = 300


def _standardised_features(patients: DataFrame) -> Column:
    """The logarithms of the measures, each scaled to mean 0 and deviation 1, as a vector."""
    logs = [log1p(name) for name in _MEASURES]
    scales = patients.agg(*(array(avg(log), deviation(log)) for log in logs)).first()
    coordinates = (
        (log - centre) / spread if spread else lit(0.0)
        for log, (centre, spread) in zip(logs, scales)
    )
    return array_to_vector(array(*coordinates))


def _fit_kmeans(
    patients: DataFrame, point: Column, segments: int, seed: int
) -> KMeansModel:
    """Cluster the distinct points, weighted by their patients.

    The starting centres are drawn per partition. Laying the points out by their own values makes
    the result independent of the input's files and of the cluster's size. A fit that does not
    settle, or leaves a segment empty, is tried again from other centres and in the end is an error.
    """
    points = materialize(patients.groupBy(*_MEASURES).count())
    distinct = points.count()
    laid_out = points.repartition(ceil(distinct / _POINTS_PER_PARTITION), *_MEASURES)
    # The default solver fails when there are fewer distinct points than centres.
    means = KMeans(
        k=segments, weightCol="count", tol=0.005, maxIter=_ITERATIONS, solver="row"
    )
    with cached(
        laid_out.sortWithinPartitions(*_MEASURES).withColumn("features", point)
    ) as data:
        for attempt in range(_ATTEMPTS):
            model = means.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(data)
            filled = sum(size > 0 for size in model.summary.clusterSizes)
            if (
                filled == min(segments, distinct)
                and model.summary.numIter < _ITERATIONS
            ):
                return model
    raise ModelFitError(
        f"k-means found no {segments} stable segments in {_ATTEMPTS} attempts"
    )


def segment_patients(
    claims: DataFrame, segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Give every patient a ``segment``, numbered from 1 by the segments' rising mean spending."""
    patients = materialize(
        patient_totals(claims, "claim_count", "inpatient_claim_count").select(
            "patient_id", *_MEASURES
        )
    )
    if patients.isEmpty():
        return patients.withColumn("segment", lit(1))
    point = _standardised_features(patients)
    model = _fit_kmeans(patients, point, segments, seed)
    clustered = model.transform(patients.withColumn("features", point))
    by_spending = Window.orderBy("spending", "prediction")
    one_per_segment = (
        clustered.groupBy("prediction")
        .agg(mean("total_paid_amount").alias("spending"))
        .withColumn("segment", row_number().over(by_spending))
    )
    return clustered.join(broadcast(one_per_segment), "prediction").select(
        *patients.columns, "segment"
    )
