"""Reporting of model evaluation metrics on held-out data."""

import logging
from collections.abc import Mapping
from typing import Any

from plantlytics.sources.folders import Folder

EVALUATION_FILE = "_evaluation.json"

logger = logging.getLogger(__name__)


def report_evaluation(model_folder: Folder, metrics: Mapping[str, Any]) -> None:
    """Log the evaluation metrics and save them alongside the model."""
    model_folder.write_json(EVALUATION_FILE, dict(metrics))
    logger.info("model %s: %s", model_folder, dict(metrics))
