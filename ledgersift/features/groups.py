"""Groups of window features over an account's prior transactions that can be computed in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from ledgersift.operators.slices import SlicedFrame
from ledgersift.operators.timeline import WindowMeasure, with_window_measures


class FeatureGroup(NamedTuple):
    """Window measures and the SQL expressions derived from them. Each step may use columns from earlier steps."""

    measures: Mapping[str, WindowMeasure]
    steps: Sequence[Mapping[str, str]]


def merge_measures(*groups: FeatureGroup) -> dict[str, WindowMeasure]:
    return {
        name: measure for group in groups for name, measure in group.measures.items()
    }


def with_feature_groups(timeline: SlicedFrame, *groups: FeatureGroup) -> SlicedFrame:
    """Compute any number of feature groups with a single shuffle and sort."""
    timeline = with_window_measures(timeline, merge_measures(*groups))
    for step_index in range(max(len(group.steps) for group in groups)):
        steps = [
            group.steps[step_index] for group in groups if step_index < len(group.steps)
        ]
        timeline = timeline.derive(
            **{name: expr for step in steps for name, expr in step.items()}
        )
    return timeline
