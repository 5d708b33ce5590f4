"""Column roles of the truck tables.

The readouts carry eight cumulative counters and six histogram families.
Bin ``i`` of family ``f`` is the column ``f_i``; bins are always listed in
numeric order (``_9`` before ``_10``), never sorted as text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

KEY = "vehicle_id"
TIME = "time_step"
SPLIT = "split"

# The eight counter channels, in feature order.
COUNTERS = ["s171_0", "s666_0", "s427_0", "s837_0", "s309_0", "s835_0", "s370_0", "s100_0"]

# Histogram families and their bin counts, in feature order.
FAMILY_BINS = {"s167": 10, "s272": 10, "s291": 11, "s158": 10, "s459": 20, "s397": 36}

SPEC_COLUMNS = [f"Spec_{i}" for i in range(8)]

# Per-counter measures, in feature order.
COUNTER_MEASURES = ["first", "last", "delta", "mean", "std", "slope", "r2"]
# Per-bin and per-derived-column statistics, in feature order.
STAT_MEASURES = ["mean", "std", "min", "max"]
DERIVED_MEASURES = ["total", "centroid"]

STUDY_LENGTH = "study_length_time_step"


@dataclass(frozen=True)
class SensorLayout:
    """Which readout columns are counters and which form histogram families."""

    counters: list[str] = field(default_factory=lambda: list(COUNTERS))
    families: dict[str, list[str]] = field(
        default_factory=lambda: {f: [f"{f}_{i}" for i in range(n)] for f, n in FAMILY_BINS.items()})
    key: str = KEY
    time: str = TIME

    @property
    def bins(self) -> list[str]:
        return [c for cols in self.families.values() for c in cols]

    @property
    def value_columns(self) -> list[str]:
        return [self.time] + self.counters + self.bins

    def restricted_to(self, columns: list[str]) -> "SensorLayout":
        """Keep only channels present in ``columns``; drop empty families."""
        present = set(columns)
        fams = {}
        for fam, cols in self.families.items():
            kept = [c for c in cols if c in present]
            if kept:
                fams[fam] = kept
        return SensorLayout([c for c in self.counters if c in present], fams, self.key, self.time)


def infer_layout(columns: list[str], counters: list[str] | None = None,
                 prefixes: list[str] | None = None) -> SensorLayout:
    """Discover histogram families by prefix, keeping bins in numeric order."""
    counters = counters if counters is not None else COUNTERS
    prefixes = prefixes if prefixes is not None else list(FAMILY_BINS)
    fams: dict[str, list[str]] = {}
    for p in prefixes:
        found = []
        for c in columns:
            head, _, tail = c.rpartition("_")
            if head == p and tail.isdigit():
                found.append((int(tail), c))
        if found:
            fams[p] = [c for _, c in sorted(found)]
    return SensorLayout([c for c in counters if c in columns], fams)


def numeric_feature_names(layout: SensorLayout | None = None) -> list[str]:
    """Ordered names of the numeric features (counter, bin, derived, study length)."""
    layout = layout or SensorLayout()
    names = [f"{c}_{m}" for c in layout.counters for m in COUNTER_MEASURES]
    names += [f"{b}_{m}" for b in layout.bins for m in STAT_MEASURES]
    names += [f"{f}_{d}_{m}" for f in layout.families for d in DERIVED_MEASURES for m in STAT_MEASURES]
    names.append(STUDY_LENGTH)
    return names
