"""Column roles of a modelling table, by name."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """Label, categorical and continuous columns of a table.

    The feature vector lists categorical columns first, then continuous ones,
    each group in the order given here. Names, not positions, identify
    columns, so removing a field never shifts another one.
    """

    label: str | None
    categorical: tuple[str, ...] = ()
    continuous: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "categorical", tuple(self.categorical))
        object.__setattr__(self, "continuous", tuple(self.continuous))
        names = self.features
        if len(set(names)) != len(names):
            raise ValueError(f"a column is listed twice: {names}")
        if self.label is not None and self.label in names:
            raise ValueError(f"the label {self.label!r} cannot be a feature")

    @property
    def features(self) -> tuple[str, ...]:
        """Feature names in vector-slot order: categorical, then continuous."""
        return self.categorical + self.continuous

    def kind(self, name: str) -> str:
        if name in self.categorical:
            return "categorical"
        if name in self.continuous:
            return "continuous"
        if name == self.label:
            return "label"
        raise KeyError(name)

    def without(self, *names: str) -> "FeatureSpec":
        """Drop features by name; an unknown name raises instead of shifting slots."""
        unknown = [n for n in names if n not in self.features]
        if unknown:
            raise ValueError(f"not a feature of this spec: {unknown}")
        drop = set(names)
        return FeatureSpec(
            self.label,
            tuple(c for c in self.categorical if c not in drop),
            tuple(c for c in self.continuous if c not in drop),
        )

    def slots(self) -> list[tuple[int, str, str]]:
        """(slot, name, kind) for every feature of the vector."""
        return [(i, n, self.kind(n)) for i, n in enumerate(self.features)]
