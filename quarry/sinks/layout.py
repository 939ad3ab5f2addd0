"""Where the delivery job keeps its outputs below one root."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DeliveryOutputs:
    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def invalid(self) -> str:
        return f"{self.root}/invalid"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"
