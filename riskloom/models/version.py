"""Data structures for a model version: its inputs, preprocessing parameters, trees and lineage."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

# A version is sent to every executor, so its size is capped. The in-house model has about 10,000 nodes.
MAX_NODES = 1_000_000


def validate_model_size(version_name: str, n_nodes: int) -> None:
    if n_nodes > MAX_NODES:
        raise ValueError(f"Version {version_name!r} has more than {MAX_NODES} nodes")


class ModelInput(NamedTuple):
    """A model input feature. Values are imputed, then scaled as ``(value - center) / spread`` before scoring."""

    feature: str
    data_type: str = "double"
    fill_value: float | None = None
    center: float = 0.0
    spread: float = 1.0


class Node(NamedTuple):
    """A split node that sends values <= ``threshold`` left, or a leaf if ``feature`` is None.

    Children are indices into the tree, with the root at index 0. ``cover`` is the node's training row count.
    """

    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_child: int | None = None
    right_child: int | None = None
    leaf_value: float | None = None
    cover: int = 1
    gain: float | None = None


Tree = tuple[Node, ...]


@dataclass(frozen=True)
class ModelVersion:
    """A boosted tree ensemble whose margin, in log-odds, is ``base_margin`` plus one leaf value from each tree.

    Null and NaN are treated as missing, as are infinities if the model was trained with ``infinite_is_missing``.
    """

    name: str
    inputs: tuple[ModelInput, ...]
    trees: tuple[Tree, ...] = field(repr=False)
    base_margin: float = 0.0
    infinite_is_missing: bool = False
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    comment: str | None = None
    source_table: str | None = None
    source_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        validate_model_size(self.name, sum(map(len, self.trees)))

    @property
    def features(self) -> list[str]:
        return [model_input.feature for model_input in self.inputs]
