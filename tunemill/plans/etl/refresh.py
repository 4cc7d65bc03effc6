"""The full refresh pipeline, from four sources to three targets in nine stages::

    extract_tracks  -> clean_tracks  --+
    extract_awards  -> clean_awards  --+-> merge -> load -> export
    extract_artists -> clean_artists --+

A run is identified by its folder, which stores each stage's output and a completion marker written
after it. Restarting with the same folder resumes the run; a new folder refreshes everything.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from tunemill.errors import StageError
from tunemill.folder import Folder
from tunemill.plans.etl import clean, enrich, extract, publish
from tunemill.runtime import run_concurrently
from tunemill.sources.csv_records import TRACK_LAYOUT, CsvLayout
from tunemill.sources.datasets import (
    ARTIST_DETAILS,
    ARTIST_PAGES,
    AWARDS,
    ROW_NO,
    TRACK_CSV,
)
from tunemill.sources.stored import StoredTable
from tunemill.sources.tables import Source, open_sources

log = logging.getLogger(__name__)

_BRANCHES = (
    ("extract_tracks", "clean_tracks"),
    ("extract_awards", "clean_awards"),
    ("extract_artists", "clean_artists"),
)
_FINAL_STAGES = ("merge", "load", "export")


@dataclass(frozen=True)
class Sources:
    """Input sources for the refresh. Extra fields in ``track_layout`` are passed through."""

    track_records: Source
    awards: Source
    artist_pages: Source
    artist_details: Source
    track_layout: CsvLayout = TRACK_LAYOUT

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create all four sources from the datasets in one data folder."""
        datasets = (TRACK_CSV, AWARDS, ARTIST_PAGES, ARTIST_DETAILS)
        return cls(*(dataset.source(spark, data_dir) for dataset in datasets))


class StageResult(NamedTuple):
    """A stage's output row count, and whether the output was reused from a previous attempt."""

    stage: str
    row_count: int
    reused: bool


@dataclass(frozen=True)
class FullRefresh:
    """A single refresh run. With ``strict``, an invalid track record fails the run."""

    spark: SparkSession
    sources: Sources
    targets: publish.Targets
    run_folder: str
    strict: bool = False

    def run(self) -> list[StageResult]:
        """Run every stage that has not finished yet."""
        return self.prepare() + self._run_in_order(_FINAL_STAGES)

    def prepare(self) -> list[StageResult]:
        """Extract and clean the three sources concurrently, stopping before the merge stage."""
        self._check_sources()
        branches = (partial(self._run_in_order, branch) for branch in _BRANCHES)
        return [
            result
            for results in run_concurrently(self.spark, *branches)
            for result in results
        ]

    def output(self, name: str) -> StoredTable:
        """Return the output table of a stage up to ``merge``, or ``bad_track_records``."""
        return StoredTable(self.spark, f"{self.run_folder}/{name}")

    def _work(self, stage: str) -> Callable[[], int]:
        sources = self.sources
        targets = self.targets
        out = self.output
        stages = {
            "extract_tracks": lambda: extract.extract_tracks(
                sources.track_records,
                out(stage),
                out("bad_track_records"),
                strict=self.strict,
                layout=sources.track_layout,
            ),
            "extract_awards": lambda: extract.extract_awards(
                sources.awards, out(stage)
            ),
            "extract_artists": lambda: extract.extract_artists(
                sources.artist_pages, sources.artist_details, out(stage)
            ),
            "clean_tracks": self._clean_tracks,
            "clean_awards": lambda: clean.store_clean_awards(
                out("extract_awards"), out(stage)
            ),
            "clean_artists": self._clean_artists,
            "merge": lambda: enrich.store_enriched(
                out("clean_tracks"),
                out("clean_awards"),
                out("clean_artists"),
                out(stage),
            ),
            "load": lambda: publish.load(out("merge"), targets),
            "export": lambda: publish.export(out("merge"), targets),
        }
        return stages[stage]

    def _clean_tracks(self) -> int:
        tracks = (
            self.output("extract_tracks").read().withColumnRenamed("line_id", ROW_NO)
        )
        return self.output("clean_tracks").replace(clean.clean_tracks(tracks))

    def _clean_artists(self) -> int:
        artists = self.output("extract_artists").read()
        cleaned = clean.clean_artists(artists, order=["page_id", "entry_no"])
        return self.output("clean_artists").replace(cleaned)

    def _receipts(self) -> Folder:
        return Folder(self.spark, f"{self.run_folder}/_receipts")

    def _check_sources(self) -> None:
        """Fail fast, reporting every unreadable source that a pending stage requires."""
        dependencies = (
            ("extract_tracks", "track records", self.sources.track_records, TRACK_CSV),
            ("extract_awards", "awards", self.sources.awards, AWARDS),
            (
                "extract_artists",
                "artist pages",
                self.sources.artist_pages,
                ARTIST_PAGES,
            ),
            (
                "extract_artists",
                "artist details",
                self.sources.artist_details,
                ARTIST_DETAILS,
            ),
        )
        completed_stages = self._receipts().names()
        open_sources(
            {
                name: (source, dataset.schema)
                for stage, name, source, dataset in dependencies
                if stage not in completed_stages
            }
        )

    def _run_in_order(self, stages: tuple[str, ...]) -> list[StageResult]:
        completion_markers, results = self._receipts(), []
        for stage in stages:
            reused = completion_markers.has(stage)
            if not reused:
                row_count = _with_one_retry(stage, self._work(stage))
                completion_markers.add_text(stage, json.dumps({"row_count": row_count}))
            row_count = json.loads(completion_markers.read_text(stage))["row_count"]
            log.info(
                "Stage %s %s: %d rows",
                stage,
                "reused" if reused else "finished",
                row_count,
            )
            results.append(StageResult(stage, row_count, reused))
        return results


def _with_one_retry(stage: str, run_stage: Callable[[], int]) -> int:
    try:
        return run_stage()
    except Exception as error:
        log.warning("Stage %s failed and is tried once more: %s", stage, error)
    try:
        return run_stage()
    except Exception as error:
        raise StageError(f"Stage {stage} failed twice: {error}") from error
