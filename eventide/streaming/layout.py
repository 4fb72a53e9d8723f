"""Where a streaming job keeps its folders, and what its input files hold."""

from __future__ import annotations

import os
from dataclasses import dataclass

INTERACTION_SCHEMA = "seq BIGINT, user_a INT, user_b INT, ts_s BIGINT, type STRING"
LINE_SCHEMA = "line_id BIGINT, file_name STRING, value STRING"


@dataclass(frozen=True)
class StreamLayout:
    """Folders a streaming job owns under its output folder."""

    root: str

    @property
    def results(self) -> str:
        return os.path.join(self.root, "results")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def control(self) -> str:
        return os.path.join(self.root, "control")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)
