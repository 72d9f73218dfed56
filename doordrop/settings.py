"""Presets and report layouts: small settings tables that are inlined into query plans as literals."""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row

MAX_SETTINGS_ROWS = 5_000


@dataclass(frozen=True)
class Preset:
    """A named set of default weights for a category. Components with weight 0 are still scaled and audited."""

    category: str
    name: str
    number: int
    weights: dict[str, float]


@dataclass(frozen=True)
class ReportLayout:
    """A category's report headings in display order, and the headings excluded from export."""

    category: str
    placed: tuple[str, ...]
    dropped: tuple[str, ...]


def read_presets(preset_weights_df: DataFrame) -> tuple[Preset, ...]:
    """Read presets from a table with one row per category, preset and component."""
    rows = sorted(
        _collect_settings_rows(preset_weights_df),
        key=lambda r: (r.category, r.preset, r.component),
    )
    presets = []
    for (category, name), group in groupby(rows, key=lambda r: (r.category, r.preset)):
        entries = list(group)
        weights = {entry.component: entry.weight for entry in entries}
        presets.append(
            Preset(category, name, min(entry.preset_no for entry in entries), weights)
        )
    return tuple(presets)


def read_layouts(report_layouts_df: DataFrame) -> tuple[ReportLayout, ...]:
    """Read layouts from a table with one row per category and heading. A null ``place`` drops the heading."""
    rows = sorted(
        _collect_settings_rows(report_layouts_df),
        key=lambda r: (r.category, r.place or 0, r.heading),
    )
    layouts = []
    for category, group in groupby(rows, key=lambda r: r.category):
        entries = list(group)
        placed = tuple(entry.heading for entry in entries if entry.place is not None)
        dropped = tuple(entry.heading for entry in entries if entry.place is None)
        layouts.append(ReportLayout(category, placed, dropped))
    return tuple(layouts)


def _collect_settings_rows(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"A settings table may hold at most {MAX_SETTINGS_ROWS} rows.")
    return rows
