"""Controller settings.

The monitor sizes each host's in-memory storage tier (a ramdisk) with a
proportional feedback controller. Its constants describe one standard host
and the control law; they are parameters here, with the standard values as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Default controller constants, in bytes unless noted.
TOTAL_MEM_BYTES = 135_199_723_520  # host memory, 125.9 GiB
QUOTA_BYTES = 64_424_509_440  # ramdisk quota and initial tier size, 60 GiB
GAIN = 0.5  # proportional gain, single precision
TARGET_UTILIZATION = 0.95  # memory utilization set point, single precision
DEADBAND_BYTES = 1_073_741_824  # half-width of the no-action band, 1 GiB
BLOCK_BYTES = 536_870_912  # tier sizes move in 512 MiB blocks

WINDOW = "1 second"  # control period: one-second event-time windows
WATERMARK_DELAY = "1 second"  # allowed out-of-orderness of event time


def free_memory_set_point(total_mem_bytes: int, target: float) -> int:
    """Free-memory set point trunc(f32(f32(1 - target) * f32(total))).

    Computed once on the driver in single precision, exactly as the control
    law defines it; double precision would give a different integer.
    """
    one_minus = np.float32(1.0) - np.float32(target)
    return int(np.float32(one_minus * np.float32(total_mem_bytes)))


@dataclass(frozen=True)
class ControllerSettings:
    """Constants of the tier-size controller (all sizes in bytes)."""

    total_mem_bytes: int = TOTAL_MEM_BYTES
    quota_bytes: int = QUOTA_BYTES
    gain: float = GAIN
    target: float = TARGET_UTILIZATION
    deadband_bytes: int = DEADBAND_BYTES
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.block_bytes <= 0:
            raise ValueError("block_bytes must be positive")
        if self.quota_bytes <= 0 or self.quota_bytes % self.block_bytes:
            raise ValueError("quota_bytes must be a positive multiple of block_bytes")
        if self.total_mem_bytes <= 0:
            raise ValueError("total_mem_bytes must be positive")
        if not 0.0 < self.target < 1.0:
            raise ValueError("target must lie strictly between 0 and 1")

    @property
    def set_point(self) -> int:
        return free_memory_set_point(self.total_mem_bytes, self.target)

    def with_(self, **changes) -> "ControllerSettings":
        return replace(self, **changes)


DEFAULT_SETTINGS = ControllerSettings()
