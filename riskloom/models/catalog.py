"""A catalog of named models stored in one directory, with a listing of the functions that consumers can call."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.registry import (
    ModelRegistry,
    list_versions,
    register_all_functions,
)
from riskloom.sources.files import Folder


class ModelCatalog:
    """Holds one registry per case-insensitive model name. Version names and aliases are scoped to their model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def model(self, name: str) -> ModelRegistry:
        """Return the model's registry, which is created in storage when its first version is added."""
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"{name!r} must be a letter followed by letters, digits and underscores"
            )
        return ModelRegistry(self.spark, f"{self._folder.path}/{name.lower()}")

    def model_names(self) -> list[str]:
        return self._folder.names()

    def listing(self) -> DataFrame:
        """Return the union of ``list_versions`` across all models."""
        listing_dfs = (
            list_versions(self.model(name).tables(), name)
            for name in self.model_names() or ["none"]
        )
        return reduce(DataFrame.union, listing_dfs)

    def register_functions(self) -> list[str]:
        """Register every listed function and alias as a SQL function in this session."""
        return [
            f
            for name in self.model_names()
            for f in register_all_functions(self.model(name).tables(), name)
        ]
