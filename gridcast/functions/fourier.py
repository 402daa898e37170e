"""Fourier terms of elapsed time."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Periods in hours (4 h, 8 h, 12 h, daily, two-day, weekly) and harmonics per period.
FOURIER_PERIODS_H = [4, 8, 12, 24, 48, 168]
FOURIER_HARMONICS = 2


def fourier_names(periods=FOURIER_PERIODS_H, harmonics=FOURIER_HARMONICS) -> list[str]:
    return [f"fourier_{fn}_{p}_{k}" for p in periods for k in range(1, harmonics + 1)
            for fn in ("sin", "cos")]


def fourier_columns(hours: Column, periods=FOURIER_PERIODS_H, harmonics=FOURIER_HARMONICS) -> list[Column]:
    """sin/cos(2*pi*k*h/p) for every period p and harmonic k; ``hours`` is elapsed hours."""
    out = []
    for p in periods:
        for k in range(1, harmonics + 1):
            angle = F.lit(2 * math.pi * k) * hours / F.lit(float(p))
            out.append(F.sin(angle).alias(f"fourier_sin_{p}_{k}"))
            out.append(F.cos(angle).alias(f"fourier_cos_{p}_{k}"))
    return out
