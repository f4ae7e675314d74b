"""Device features: flags for the account's primary device, unknown devices and device switches."""

from __future__ import annotations

from ledgersift.features.groups import FeatureGroup
from ledgersift.functions.columns import flag
from ledgersift.functions.risk import UNKNOWN_DEVICE
from ledgersift.operators.slices import SlicedFrame
from ledgersift.operators.timeline import RollingAggregate

# A device_id change from non-null to null counts as a switch; null to non-null does not.
DEVICE_SWITCH = FeatureGroup(
    measures={"prev_device": RollingAggregate("last(device_id)", 1)},
    steps=[
        {
            "device_switched": flag(
                "prev_device IS NOT NULL AND device_id IS DISTINCT FROM prev_device"
            )
        }
    ],
)


def with_device_flags(timeline: SlicedFrame) -> SlicedFrame:
    """Mark the account's usual device and the exact unknown-device code. Needs the account profile."""
    return timeline.derive(
        is_known_device=flag("device_id = acct_primary_device"),
        is_unknown_device=flag(f"device_id = '{UNKNOWN_DEVICE}'"),
    )
