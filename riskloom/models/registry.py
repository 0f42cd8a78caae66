"""A table-backed model registry with case-insensitive lookup by version name or alias."""

import datetime
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import cached_property, partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size

from riskloom.functions import sql
from riskloom.models.custom import CustomModel
from riskloom.models.scoring import MODEL_NAME, register_functions, versioned_name
from riskloom.models.version import ModelInput, ModelVersion, Node, validate_model_size
from riskloom.session import run_in_parallel, create_local_df
from riskloom.sources.files import Journal
from riskloom.sources.tables import AppendLog, table_path

AnyVersion = ModelVersion | CustomModel

DEFAULT_ALIAS = "default"
PRODUCTION_ALIAS = "production"

_INPUTS_TYPE = "array<struct<feature string, data_type string, fill_value double, center double, spread double>>"
_NODES_TYPE = (
    "array<struct<feature string, threshold double, missing_left boolean, left_child int, "
    "right_child int, leaf_value double, cover bigint, gain double>>"
)
_VERSION_SCHEMA = (
    f"version_name string, created_at timestamp_ntz, base_margin double, inputs {_INPUTS_TYPE}, "
    "infinite_is_missing boolean, metrics map<string,double>, comment string, source_table string, "
    "source_columns array<string>, outputs string, custom_folder string"
)


class UnknownVersionError(LookupError):
    """No version has the requested name or alias."""


class NameTakenError(ValueError):
    """The name is already used by a version or an alias."""


class ModelTables:
    """A read-only set of model versions, backed by two tables: one row per version and one row per tree."""

    def __init__(self, versions: DataFrame, trees: DataFrame):
        self.versions = versions
        self.trees = trees

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ModelTables":
        """Read the ``model_versions`` and ``model_trees`` tables from a data directory."""
        versions_reader = spark.read.schema(f"{_VERSION_SCHEMA}, aliases array<string>")
        trees_reader = spark.read.schema(
            f"version_name string, tree_no int, nodes {_NODES_TYPE}"
        )
        return cls(
            versions_reader.parquet(table_path(data_dir, "model_versions")),
            trees_reader.parquet(table_path(data_dir, "model_trees")),
        )

    @cached_property
    def _headers(self) -> dict[str, Row]:
        rows = sorted(
            self.versions.collect(), key=lambda row: (row.created_at, row.version_name)
        )
        return {row.version_name: row for row in rows}

    @property
    def names(self) -> list[str]:
        """The version names as stored, oldest first."""
        return list(self._headers)

    @property
    def aliases(self) -> dict[str, str]:
        return {
            alias.lower(): name
            for name, row in self._headers.items()
            for alias in row.aliases
        }

    def resolve(self, name_or_alias: str) -> str:
        """Resolve a name or alias to the stored version name."""
        name = {**self.aliases, **{name.lower(): name for name in self.names}}.get(
            name_or_alias.lower()
        )
        if name is None:
            known_names = ", ".join([*self.names, *self.aliases]) or "none"
            raise UnknownVersionError(
                f"No model version or alias {name_or_alias!r}; known are: {known_names}"
            )
        return name

    def signature(self, name_or_alias: str) -> tuple[ModelInput, ...]:
        return tuple(
            ModelInput(*model_input)
            for model_input in self._headers[self.resolve(name_or_alias)].inputs
        )

    def load(self, name_or_alias: str = DEFAULT_ALIAS) -> AnyVersion:
        return self.load_all([name_or_alias])[0]

    def load_all(
        self, names_or_aliases: Iterable[str] | None = None
    ) -> list[AnyVersion]:
        """Load the requested versions, or all by default. Model sizes are validated before any tree is collected."""
        names = (
            self.names
            if names_or_aliases is None
            else [self.resolve(name) for name in names_or_aliases]
        )
        trees_df = self.trees.filter(col("version_name").isin(names))
        for name, n_nodes in (
            trees_df.groupBy("version_name").agg(F.sum(size("nodes"))).collect()
        ):
            validate_model_size(name, n_nodes)
        arrow_table = trees_df.toArrow().sort_by("tree_no")
        trees = defaultdict(list)
        for name, nodes in zip(
            arrow_table["version_name"].to_pylist(), arrow_table["nodes"]
        ):
            trees[name].append(
                tuple(
                    map(Node, *(field.to_pylist() for field in nodes.values.flatten()))
                )
            )
        return [
            (
                CustomModel.load(self.versions.sparkSession, metadata.custom_folder)
                if metadata.custom_folder
                else ModelVersion(
                    name=metadata.version_name,
                    inputs=self.signature(metadata.version_name),
                    trees=tuple(trees[metadata.version_name]),
                    base_margin=metadata.base_margin,
                    infinite_is_missing=bool(metadata.infinite_is_missing),
                    metrics=metadata.metrics or {},
                    comment=metadata.comment,
                    source_table=metadata.source_table,
                    source_columns=tuple(metadata.source_columns or ()),
                )
            )
            for metadata in map(self._headers.get, names)
        ]


class ModelRegistry:
    """The registry for one model: a directory of immutable versions and the mutable aliases that point to them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = AppendLog(
            spark, f"{path}/versions", f"{_VERSION_SCHEMA}, trees array<{_NODES_TYPE}>"
        )
        self._aliases = Journal(spark, f"{path}/aliases")

    def add_all(
        self, source: ModelTables, versions: Iterable[AnyVersion] | None = None
    ) -> None:
        """Import the versions and aliases of ``source``. If given, ``versions`` are registered in place of its own."""
        run_in_parallel(
            self.spark,
            *(
                partial(self.register, version, version.name)
                for version in versions or source.load_all()
            ),
        )
        for alias, name in source.aliases.items():
            self.set_alias(alias, name)

    def has(self, name: str) -> bool:
        """Return whether a version or an alias with this name exists."""
        return (
            self._versions.has(folder_name(name))
            or name.lower() in self._alias_targets()
        )

    def require_free(self, name: str) -> None:
        if self.has(name) or name.lower() == DEFAULT_ALIAS:
            raise NameTakenError(
                f"The name {name!r} is taken; choose another, or leave it out to get one"
            )

    def next_name(self) -> str:
        number = len(self._versions.entries()) + 1
        while self.has(f"v{number}"):
            number += 1
        return f"v{number}"

    def register(self, version: AnyVersion, name: str | None = None) -> AnyVersion:
        """Store a tree or custom model under an unused name, generated if omitted, and return the named version."""
        named_version = replace(version, name=name or self.next_name())
        self.require_free(named_version.name)
        record = {
            **vars(named_version),
            "version_name": named_version.name,
            "created_at": datetime.datetime.now(datetime.UTC).replace(tzinfo=None),
            "metrics": list(named_version.metrics.items()),
        }
        if isinstance(named_version, CustomModel):
            record["inputs"] = [
                ModelInput(feature, "any") for feature in named_version.inputs
            ]
            record["custom_folder"] = f"custom/{uuid.uuid4().hex}"
            named_version.save(self.spark, f"{self.path}/{record['custom_folder']}")
        record_df = create_local_df(self.spark, [record], self._versions.schema.toDDL())
        self._versions.append(record_df, folder_name(named_version.name))
        return named_version

    def set_alias(self, alias: str, version_name: str) -> None:
        """Atomically point an alias at a version. To roll back, point it at the previous version."""
        if self._versions.has(folder_name(alias)):
            raise NameTakenError(f"{alias!r} is the name of a version")
        if not self._versions.has(folder_name(version_name)):
            raise UnknownVersionError(f"No model version {version_name!r}")
        targets = {**self._alias_targets(), alias.lower(): version_name.lower()}
        self._aliases.add(
            {"moved_at": datetime.datetime.now(datetime.UTC), "aliases": targets}
        )

    def target_of(self, alias: str) -> str:
        """Return the lowercase version name that an alias has been set to, without triggering a Spark job."""
        if alias.lower() not in (targets := self._alias_targets()):
            raise UnknownVersionError(f"The alias {alias!r} has not been set")
        return targets[alias.lower()]

    def tables(self) -> ModelTables:
        """Return a snapshot of the registry. Until the ``default`` alias is set, it points to the oldest version."""
        versions_df = self._versions.read().withColumn(
            "custom_folder", concat(lit(f"{self.path}/"), "custom_folder")
        )
        targets = {
            alias: sql.text(name) for alias, name in self._alias_targets().items()
        }
        targets.setdefault(
            DEFAULT_ALIAS, "first(lower(version_name)) OVER (ORDER BY created_at)"
        )
        alias_exprs = (
            f"if(lower(version_name) = {name}, {sql.text(alias)}, NULL)"
            for alias, name in targets.items()
        )
        trees_df = versions_df.selectExpr(
            "version_name", "posexplode(trees) AS (position, nodes)"
        )
        return ModelTables(
            versions_df.drop("trees").selectExpr(
                "*", f"array_compact(array({', '.join(alias_exprs)})) AS aliases"
            ),
            trees_df.selectExpr("version_name", "position + 1 AS tree_no", "nodes"),
        )

    def load(self, name_or_alias: str = DEFAULT_ALIAS) -> AnyVersion:
        return self.tables().load(name_or_alias)

    def _alias_targets(self) -> Mapping[str, str]:
        return (self._aliases.latest() or {"aliases": {}})["aliases"]


def register_all_functions(
    tables: ModelTables, model_name: str = MODEL_NAME
) -> list[str]:
    """Register the SQL UDFs ``<model>_<name>_predict_proba`` and ``_predict`` for every version and alias.

    Custom models only get ``_predict``. UDFs prefixed with just the model name use the default version.
    Call this again after reassigning an alias.
    """
    versions = {version.name: version for version in tables.load_all()}
    prefixes = {
        versioned_name(model_name, name): tables.resolve(name)
        for name in (*tables.names, *tables.aliases)
    }
    prefixes[model_name] = tables.resolve(DEFAULT_ALIAS)
    spark = tables.versions.sparkSession
    udf_names = []
    for prefix, name in prefixes.items():
        if isinstance(versions[name], CustomModel):
            udf_names.append(f"{prefix}_predict")
            versions[name].register(spark, udf_names[-1])
        else:
            udf_names += register_functions(spark, versions[name], prefix)
    return udf_names


def list_versions(tables: ModelTables, model_name: str = MODEL_NAME) -> DataFrame:
    """Return one row per version and function, with aliases, signature, metrics and lineage, using only metadata.

    ``sql_name`` is the UDF name that ``register_all_functions`` registers.
    """
    prefix_entries = (
        f"{sql.text(name)}, {sql.text(versioned_name(model_name, name))}"
        for name in ["", *tables.names]
    )
    function_expr = "explode(nvl2(custom_folder, array('PREDICT'), array('PREDICT', 'PREDICT_PROBA'))) AS function_name"
    return tables.versions.selectExpr("*", function_expr).selectExpr(
        f"{sql.text(model_name)} AS model_name",
        "version_name",
        "function_name",
        f"map({', '.join(prefix_entries)})[version_name] || '_' || lower(function_name) AS sql_name",
        "sort_array(transform(aliases, alias -> lower(alias))) AS aliases",
        "inputs.feature AS input_names",
        "inputs.data_type AS input_types",
        *(
            "outputs",
            "metrics",
            "comment",
            "source_table",
            "source_columns",
            "created_at",
        ),
    )


def folder_name(name: str) -> str:
    """Return a version's directory name, lowercased for case-insensitive lookup and URL-encoded to be path-safe."""
    return quote(name.lower(), safe="")
