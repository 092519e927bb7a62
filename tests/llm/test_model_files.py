"""Test that fitted models are unchanged by a save/load round trip."""

from dataclasses import asdict

import numpy as np
import pytest

from seekframe.llm.boosted_trees import Forest, fit_forest
from seekframe.llm.model_files import load_model, save_model
from seekframe.llm.whitening import Whitening

POINTS = np.random.default_rng(1).normal(size=(200, 3)).astype(np.float32)
MODELS = [
    fit_forest(POINTS, (POINTS[:, 0] > 0).astype(float)),
    Whitening(200, np.array([0.1, 0.2]), np.eye(2), np.array([2.0, 1 / 3]), 7 / 3),
    Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0),
]


@pytest.mark.parametrize("model", MODELS)
def test_model_round_trips_exactly_and_is_never_overwritten(spark, tmp_path, model):
    path = str(tmp_path / "model.npz")
    save_model(spark, model, path)
    with pytest.raises(FileExistsError):
        save_model(spark, MODELS[0], path)
    np.testing.assert_equal(asdict(load_model(spark, type(model), path)), asdict(model))
    with pytest.raises(ValueError, match="holds no"):
        load_model(spark, Whitening if isinstance(model, Forest) else Forest, path)
