"""Single-precision arithmetic of the tier-size controller, as Spark columns.

The control law is defined in float32 with rounding after every operation.
Spark evaluates float * float and float - float in single precision, but
division always goes through double, and Catalyst folds a long -> float ->
double cast chain into long -> double, silently dropping the float rounding.
So every value that must be rounded to float32 goes through ``f32``:
long/double -> double -> float. For integers below 2^53 the first step is
exact, so the only rounding is the float one; a double quotient of two
floats rounded to float equals the float quotient.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwatch.config import ControllerSettings


def f32(x: Column) -> Column:
    """Round to single precision (see the module docstring)."""
    return x.cast("double").cast("float")


def f32_lit(value: float) -> Column:
    """A float32 literal holding ``float32(value)``."""
    return F.lit(float(np.float32(value))).cast("float")


LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


def saturated_long(x: Column) -> Column:
    """Truncate a float, double or decimal to a long; beyond its range, the nearest long (NaN: 0)."""
    return (
        F.when(F.isnan(x.cast("double")), F.lit(0).cast("long"))
        .when(x.cast("double") >= F.lit(float(LONG_MAX)), F.lit(LONG_MAX))
        .when(x.cast("double") <= F.lit(float(LONG_MIN)), F.lit(LONG_MIN))
        .otherwise(x.try_cast("long"))
    )


def _col(x: Column | int | float) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def saturated_difference(a: Column, b: Column) -> Column:
    """a - b of two longs; beyond the range of a long, the nearest long."""
    exact = F.try_subtract(a.cast("long"), b.cast("long"))
    return F.coalesce(exact, F.when(a.isNotNull() & b.isNotNull(), F.when(a < b, F.lit(LONG_MIN)).otherwise(F.lit(LONG_MAX))))


def used_memory_f32(mem_free: Column, total_mem: Column | int) -> Column:
    """float32(total - free): the difference is exact, and kept within 64 bits, then rounded."""
    return f32(saturated_difference(_col(total_mem), mem_free))


def utilization_f32(used_f: Column, total_mem: Column | int) -> Column:
    """float32(used_f / float32(total)); as in IEEE arithmetic, a total of zero gives an infinity or NaN."""
    total_f = f32(_col(total_mem)) if isinstance(total_mem, Column) else f32_lit(total_mem)
    by_zero = F.when(used_f == 0, F.lit(float("nan"))).otherwise(F.signum(used_f) * F.lit(float("inf")))
    return f32(F.when(total_f == 0, by_zero).otherwise(F.try_divide(used_f, total_f)))


def pressure_flag(util: Column, target: float) -> Column:
    """Memory pressure: utilization at or above the target, compared in float32."""
    return util >= f32_lit(target)


def proportional_correction(used_f: Column, util: Column, gain: float, target: float) -> Column:
    """delta = trunc(((gain * used_f) * (util - target)) / target), float32 steps, as a long."""
    g, r = f32_lit(gain), f32_lit(target)
    step = f32((g * used_f) * (util - r))
    return saturated_long(f32(step / r))


def block_step(delta: Column, block_bytes: int) -> Column:
    """k = floor(-delta / block) + 1: the size change in blocks before clamping.

    Moving a size that is a multiple of the block to the next boundary
    strictly above ``size - delta`` adds exactly k blocks. The quotient is
    exact in double for |delta| < 2^53, so ``floor`` is exact. Steps beyond 32
    bits are far larger than any quota and stop at the nearest 32-bit number.
    """
    steps = F.floor(-delta.cast("double") / F.lit(block_bytes)) + F.lit(1)
    return F.greatest(F.lit(-(1 << 31)), F.least(F.lit((1 << 31) - 1), steps)).cast("int")


def block_quantize(size: Column, block_bytes: int) -> Column:
    """Move a size to the next block boundary strictly above it: (floor(n / B) + 1) * B."""
    return (F.floor(size / F.lit(block_bytes)) + F.lit(1)).cast("long") * F.lit(block_bytes)


def set_point_col(total_mem: Column, target: float) -> Column:
    """Per-row free-memory set point trunc(f32(f32(1 - target) * f32(total)))."""
    one_minus = f32_lit(float(np.float32(1.0) - np.float32(target)))
    return f32(one_minus * f32(total_mem)).cast("long")


def eviction_bytes(size: Column, pressure: Column, disk_used: Column, quota: Column | int) -> Column:
    """quota - size, plus quota - disk_used under memory pressure; not clamped to the quota."""
    q = _col(quota).cast("long")
    base = q - size
    more = F.when(pressure, saturated_difference(q, disk_used)).otherwise(F.lit(0).cast("long"))
    return F.coalesce(F.try_add(base, more), F.when(more.isNotNull() & size.isNotNull(), F.when(more > 0, F.lit(LONG_MAX)).otherwise(F.lit(LONG_MIN))))


def controller_terms(
    mem_free: Column,
    settings: ControllerSettings,
    total_mem: Column | None = None,
) -> dict[str, Column]:
    """The stateless terms of one acting window: used_f, util, pressure, delta, k."""
    total = total_mem if total_mem is not None else settings.total_mem_bytes
    used_f = used_memory_f32(mem_free, total)
    util = utilization_f32(used_f, total)
    delta = proportional_correction(used_f, util, settings.gain, settings.target)
    return {
        "used_f": used_f,
        "util": util,
        "pressure": pressure_flag(util, settings.target),
        "delta": delta,
        "k": block_step(delta, settings.block_bytes),
    }


def _used_and_utilization(free: int, settings: ControllerSettings) -> tuple[np.float32, np.float32]:
    used = np.float32(float(max(LONG_MIN, min(LONG_MAX, settings.total_mem_bytes - free))))
    return used, used / np.float32(settings.total_mem_bytes)


def under_pressure(free: int, settings: ControllerSettings) -> bool:
    """``pressure_flag`` of one reading, for walks whose readings depend on what came before."""
    return bool(_used_and_utilization(free, settings)[1] >= np.float32(settings.target))


def judged(free: int, settings: ControllerSettings) -> int:
    """``block_step`` of one reading; 0 within the deadband."""
    if abs(free - settings.set_point) < settings.deadband_bytes:
        return 0
    used, utilization = _used_and_utilization(free, settings)
    target = np.float32(settings.target)
    with np.errstate(over="ignore"):
        delta = np.float32(settings.gain) * used * (utilization - target) / target
    steps = math.floor(-float(max(LONG_MIN, min(LONG_MAX, int(delta)))) / settings.block_bytes) + 1
    return max(-(1 << 31), min((1 << 31) - 1, steps))
