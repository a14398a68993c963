"""Model registry that stores fitted models in the warehouse with a single-row metrics table."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tantiem.storage import Warehouse

log = logging.getLogger(__name__)


def new_model_folder(warehouse: Warehouse, name: str) -> str:
    """Return a unique path for a model, which stays inactive until :func:`publish_model`."""
    return f"{warehouse.table(name).path}/model-{uuid4().hex}"


def publish_model(
    warehouse: Warehouse, name: str, folder: str, metrics: DataFrame
) -> None:
    """Make the model saved in ``folder`` the current version and record its metrics."""
    report_metrics(
        warehouse, name, metrics.withColumn("model", lit(folder.rpartition("/")[2]))
    )


def get_current_model_folder(warehouse: Warehouse, name: str) -> str:
    """Return the path of the latest model published under ``name``."""
    table = warehouse.table(name)
    return f"{table.path}/{table.read().first().model}"


def list_unused_model_folders(warehouse: Warehouse, name: str) -> list[str]:
    """The models under ``name`` that were replaced or never published."""
    path = warehouse.table(name).path
    model_paths = [
        f"{path}/{folder}" for folder in warehouse.files.names(path, "model-*")
    ]
    return (
        sorted(set(model_paths) - {get_current_model_folder(warehouse, name)})
        if model_paths
        else []
    )


def report_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Overwrite the table ``name`` with a single row of metrics and log it."""
    table = warehouse.table(name)
    table.replace(metrics)
    log.info("%s: %s", name, table.read().first().asDict())
