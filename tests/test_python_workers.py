"""Tests that each task uses one Python worker. A second would stay alive and double executor memory."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rentframe.kernels import coalitions
from rentframe.kernels.arrays import matrix
from rentframe.models import knn, shapley
from rentframe.models.dataset import Dataset
from rentframe.models.features import Encoder, Feature
from rentframe.operators import neighbours
from tests.support import table


def trace_workers(func, folder):
    def wrapper(*args, **kwargs):
        (folder / f"{TaskContext.get().taskAttemptId()}.{os.getpid()}").touch()
        return func(*args, **kwargs)

    return wrapper


def max_workers_per_task(folder):
    return max(Counter(trace_file.stem for trace_file in folder.iterdir()).values())


def test_shapley_sample_generation_and_scoring_use_one_worker_per_task(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        coalitions, "blend_rows", trace_workers(coalitions.blend_rows, tmp_path)
    )
    traced_matrix = trace_workers(matrix, tmp_path)

    def predict_rents(features: pa.Array) -> pa.Array:
        return pa.array(traced_matrix(features) @ np.array([2.0, 10.0]))

    def predict(df):
        return df.withColumn(
            "predicted", F.arrow_udf(predict_rents, "double")("features")
        )

    schema = "lease_id bigint, area double, stops double"
    explain_df = table(spark, schema, [(1, 5.0, 4.0)])
    background_df = table(spark, schema, [(2, 1.0, 0.0), (3, 3.0, 2.0)])
    encoder = Encoder((Feature("area"), Feature("stops")))
    actual = shapley.shapley_values(
        predict, encoder, explain_df, background_df
    ).collect()
    assert {row.feature: row.phi for row in actual} == pytest.approx(
        {"area": 6, "stops": 30}
    )
    assert max_workers_per_task(tmp_path) == 1


def test_knn_cross_validation_searches_and_averages_in_same_worker(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(neighbours, "Cell", trace_workers(neighbours.Cell, tmp_path))
    monkeypatch.setattr(
        knn, "running_means", trace_workers(knn.running_means, tmp_path)
    )
    values = np.random.default_rng(1).integers(1, 30, (60, 2)).astype(float)
    rows = [(lease_id, *row) for lease_id, row in enumerate(values.tolist())]
    leases_df = table(spark, "lease_id bigint, rent double, area double", rows)
    data = Dataset.prepare(leases_df, ["area"], []).scaled()

    broadcast_cv = knn.cross_validate(data, [1, 3])
    assert max_workers_per_task(tmp_path) == 1

    monkeypatch.setattr(neighbours, "BROADCAST_BYTES", 0)
    partitioned_cv = knn.cross_validate(data, [1, 3])
    assert len(broadcast_cv) == 4
    assert [s.mean_mae for s in broadcast_cv] == pytest.approx(
        [s.mean_mae for s in partitioned_cv]
    )
