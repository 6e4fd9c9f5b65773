"""Thresholds that affect analysis results. The defaults suit short paired-end reads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class ReadFilter:
    """Read trimming options and the quality filters applied after trimming."""

    adapter: str = "CTGTCTCTTATACACATCT"
    front_adapter: str | None = None
    min_adapter_overlap: int = 4
    min_poly_g: int = 10
    min_length: int = 30
    min_quality: int = 20
    max_low_quality_pct: int = 40
    max_n: int = 5


@dataclass(frozen=True)
class Binning:
    """Thresholds for the two binners and for consensus bin selection."""

    min_composition_contig: int = 1_500
    max_distance: float = 0.025
    max_depth_ratio: float = 1.5
    min_graph_contig: int = 300
    min_marker_pct: float = 20
    min_bin_size: int = 100_000
    min_bin_score: float = 0.001


@dataclass(frozen=True)
class MagCriteria:
    """Criteria for a bin to qualify as a metagenome-assembled genome (MAG). Both bounds are inclusive."""

    min_completeness: float = 50
    max_contamination: float = 30


@dataclass(frozen=True)
class Methods:
    """Flags for slower, more sensitive methods, each replacing one stage of the full pipeline."""

    multi_k_assembly: bool = False
    gene_model: bool = False
    gapped_search: bool = False


@dataclass(frozen=True)
class Settings:
    """All analysis settings for a project.

    ``hosts`` lists the reference databases used for host read removal, in order. Use ``("human",)``
    to disable the animal host filter.
    """

    reads: ReadFilter = ReadFilter()
    binning: Binning = Binning()
    mags: MagCriteria = MagCriteria()
    methods: Methods = Methods()
    hosts: tuple[str, ...] = ("host", "human")
    min_contig_length: int = 300
    rescue_window: float = 0.01

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON. Missing keys use their defaults; unknown keys raise TypeError."""
        kwargs = dict(config)
        sections = {
            "reads": ReadFilter,
            "binning": Binning,
            "mags": MagCriteria,
            "methods": Methods,
        }
        for name, section_cls in sections.items():
            kwargs[name] = section_cls(**kwargs.get(name, {}))
        kwargs["hosts"] = tuple(kwargs.get("hosts", cls.hosts))
        return cls(**kwargs)


DEFAULTS = Settings()
