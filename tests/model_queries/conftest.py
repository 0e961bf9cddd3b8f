"""Fixtures providing brute-force reference results shared across model tests."""

import pytest

from rentframe.models import presets
from rentframe.models.linear import TARGETS
from tests import plain_models as plain


@pytest.fixture(scope="session")
def segments(data_dir):
    return plain.load_segments(data_dir)


@pytest.fixture(scope="session")
def distributions(spark):
    """Return the Apache Commons Math distribution package bundled with Spark."""
    return spark._jvm.org.apache.commons.math3.distribution


@pytest.fixture(scope="session")
def fits(segments, distributions):
    return {
        (name, target): plain.fitted(segment, target, distributions)
        for name, segment in segments.items()
        for target in TARGETS
    }


@pytest.fixture(scope="session")
def tuned(segments):
    results = {}
    for name, segment in segments.items():
        selected = segment.only(presets.KNN_SELECTED_FEATURES[name])
        results[name, "all"] = segment, *plain.knn_grid_search(segment, range(1, 15))
        results[name, "selected"] = selected, *plain.knn_grid_search(
            selected, range(2, 15)
        )
    return results
